WITH issued AS (
    FROM (
        FROM forecast_log
        QUALIFY row_number() OVER (PARTITION BY store_number, origin_date, date ORDER BY written_at DESC) = 1
    )
    WHERE isfinite(fc_base_units)
)
SELECT origin_date, date, 'county' AS level, county, sum(fc_base_units) AS fc_base_units, count(*) AS n_stores
FROM issued LEFT JOIN store_directory USING (store_number)
GROUP BY origin_date, date, county
UNION ALL
SELECT origin_date, date, 'total', NULL, sum(fc_base_units), count(*)
FROM issued
GROUP BY origin_date, date
