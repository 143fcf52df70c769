WITH pairs AS (
    SELECT w.store_number, w.date, f.fc_base_units - w.total_sales AS miss
    FROM store_weeks AS w
    JOIN forecast_log AS f ON w.store_number IS NOT DISTINCT FROM f.store_number AND w.date = f.date
    WHERE isfinite(f.fc_base_units) AND f.origin_date < f.date
    QUALIFY row_number() OVER (PARTITION BY w.store_number, w.date ORDER BY origin_date DESC, written_at DESC) = 1
)
SELECT store_number, count(*) AS n_weeks, max(date) AS last_date, sum(miss) AS error_sum, avg(abs(miss)) AS mae,
    error_sum / nullif(n_weeks * mae, 0) AS signal, coalesce(round(abs(signal), 6) > 0.5, false) AS alarm
FROM pairs
GROUP BY store_number
