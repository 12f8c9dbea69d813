WITH assessed AS (
    SELECT
        run_at,
        suite,
        check_name,
        column_name,
        CASE WHEN check_name = 'unique'
            THEN count(raw_value) OVER (PARTITION BY run_at, suite, check_name, raw_value) > 1
            ELSE faulted END AS faulted
    FROM unnest(['2024-01-01 07:00', '2024-07-01 07:00', '2025-01-01 07:00']::TIMESTAMP[]) runs(run_at)
    JOIN raw_check_values ON _loaded_at <= run_at
), results AS (
    SELECT
        strftime(run_at, '%Y%m%d-%H%M%S') || '-raw-validation' AS run_name,
        suite,
        check_name,
        column_name,
        count(*) AS table_rows,
        CASE WHEN check_name <> 'row_count' THEN count(*) FILTER (faulted) END AS unexpected_count,
        coalesce(unexpected_count = 0, table_rows BETWEEN fewest AND most) AS success
    FROM assessed
    JOIN row_count_bounds USING (suite)
    GROUP BY run_at, suite, check_name, column_name, fewest, most
)
SELECT
    *,
    unexpected_count - lag(unexpected_count) OVER (
        PARTITION BY suite, check_name, column_name ORDER BY run_name
    ) AS unexpected_change
FROM results
