WITH points AS (
    SELECT
        geolocation_zip_code_prefix AS zip_code_prefix,
        as_number(geolocation_lat) AS lat,
        as_number(geolocation_lng) AS lng,
        geolocation_city AS city,
        geolocation_state AS state
    FROM raw_geolocation
    WHERE zip_code_prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), positions AS (
    SELECT
        zip_code_prefix,
        count(*) AS point_count,
        list_sort(list(lat))[(count(*) + 1) // 2] AS lat,
        list_sort(list(lng))[(count(*) + 1) // 2] AS lng
    FROM (SELECT DISTINCT zip_code_prefix, lat, lng FROM points)
    GROUP BY zip_code_prefix
), cities AS (
    SELECT DISTINCT ON (zip_code_prefix) zip_code_prefix, city
    FROM points WHERE city IS NOT NULL
    GROUP BY zip_code_prefix, city
    ORDER BY count(DISTINCT (lat, lng)) DESC, city
), states AS (
    SELECT DISTINCT ON (zip_code_prefix) zip_code_prefix, state
    FROM points WHERE state IS NOT NULL
    GROUP BY zip_code_prefix, state
    ORDER BY count(DISTINCT (lat, lng)) DESC, state
)
SELECT *
FROM positions
LEFT JOIN cities USING (zip_code_prefix)
LEFT JOIN states USING (zip_code_prefix)
