WITH issued AS (
    FROM (
        FROM forecast_log
        QUALIFY row_number() OVER (PARTITION BY store_number, origin_date, date ORDER BY written_at DESC) = 1
    )
    WHERE isfinite(fc_base_units)
),
changes AS (
    SELECT *, abs(total_sales - lag(total_sales, 52) OVER (PARTITION BY store_number ORDER BY date)) AS change
    FROM store_weeks
),
pairs AS (
    SELECT w.store_number, w.total_sales, w.scale, f.fc_base_units - w.total_sales AS miss
    FROM issued AS f
    JOIN (SELECT *, avg(change) OVER (PARTITION BY store_number) AS scale FROM changes) AS w
        ON f.store_number IS NOT DISTINCT FROM w.store_number AND f.date = w.date
)
SELECT store_number, count(*) AS n_pairs, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse,
    sum(abs(miss)) / nullif(sum(abs(total_sales)), 0) AS wape, mae / nullif(max(scale), 0) AS mase
FROM pairs
GROUP BY store_number
