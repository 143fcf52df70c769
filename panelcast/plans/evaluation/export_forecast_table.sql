WITH newest AS (
    SELECT DISTINCT store_number, date, CASE WHEN isfinite(fc_base_units) THEN fc_base_units END AS fc_base_units
    FROM forecast_log
    QUALIFY rank() OVER (PARTITION BY store_number ORDER BY origin_date DESC, written_at DESC) = 1
)
SELECT row_number() OVER (ORDER BY store_number NULLS LAST, date) AS row_index, *
FROM newest
