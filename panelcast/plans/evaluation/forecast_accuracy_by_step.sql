WITH issued AS (
    FROM (
        FROM forecast_log
        QUALIFY row_number() OVER (PARTITION BY store_number, origin_date, date ORDER BY written_at DESC) = 1
    )
    WHERE isfinite(fc_base_units)
),
pairs AS (
    SELECT floor((f.date - f.origin_date) / 7)::INT AS step, abs(a.total_sales) AS size,
        f.fc_base_units - a.total_sales AS miss, o.total_sales - a.total_sales AS naive_miss
    FROM issued AS f
    JOIN store_weeks AS a ON f.store_number IS NOT DISTINCT FROM a.store_number AND f.date = a.date
    JOIN store_weeks AS o ON f.store_number IS NOT DISTINCT FROM o.store_number AND f.origin_date = o.date
)
SELECT step, count(*) AS n_pairs, sum(abs(miss)) / nullif(sum(size), 0) AS wape,
    sum(abs(naive_miss)) / nullif(sum(size), 0) AS naive_wape, sum(miss) / nullif(sum(size), 0) AS bias_share,
    count(*) FILTER (abs(miss) < abs(naive_miss) - 0.0001) / count(*) AS win_share
FROM pairs
GROUP BY step
