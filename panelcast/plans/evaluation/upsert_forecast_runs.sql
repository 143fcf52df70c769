WITH complete AS (
    FROM (SELECT DISTINCT * FROM forecast_log)
    WINDOW run AS (PARTITION BY store_number, origin_date, written_at)
    QUALIFY count(*) OVER run = 18 AND count(*) FILTER (isfinite(fc_base_units)) OVER run = 18
)
SELECT store_number, date, fc_base_units, origin_date, (count(*) OVER (PARTITION BY store_number, date))::INT AS n_runs
FROM complete
QUALIFY row_number() OVER (PARTITION BY store_number, date ORDER BY origin_date DESC, written_at DESC) = 1
