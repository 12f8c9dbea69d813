WITH layouts AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS expected
    FROM information_schema.columns
    JOIN expected_tables USING (table_name)
    WHERE ordinal_position <= width
    GROUP BY table_name
), headers AS (
    SELECT *, string_split(lower(regexp_replace(record_text, '[\x{FEFF}"\s]', '', 'g')), ',') AS found
    FROM landing_records
    JOIN layouts USING (table_name)
    WHERE record_no = 1
)
SELECT
    table_name,
    file_name,
    landed_at,
    CASE
        WHEN len([n FOR n IN range(1, len(expected) + 1) IF found[n] <> expected[n] AND found[n] IN expected]) > 0
            THEN 'reordered'
        WHEN len(found) < len(expected) THEN 'shortened'
        WHEN found[:len(expected)] <> expected THEN 'renamed'
        WHEN len(found) > len(expected) THEN 'extended'
        ELSE 'ok'
    END AS status,
    list_aggr([name FOR name IN expected IF name NOT IN found], 'string_agg', ', ') AS missing_columns,
    list_aggr([name FOR name IN found IF name NOT IN expected], 'string_agg', ', ') AS unknown_columns
FROM headers
