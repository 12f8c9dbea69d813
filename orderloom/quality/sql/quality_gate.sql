WITH suites AS (
    SELECT
        suite,
        count(*) AS check_count,
        count(*) FILTER (NOT success) AS failed_count,
        string_agg(label, ', ' ORDER BY label) FILTER (NOT success) AS failed_checks,
        bool_and(success) AS success
    FROM (SELECT *, check_name || ':' || column_name AS label FROM raw_checkpoint)
    GROUP BY suite
)
SELECT
    *,
    (SELECT count(*) FROM suites WHERE success) AS suites_passed,
    (SELECT bool_and(success) FROM suites) AS gate_open
FROM suites
