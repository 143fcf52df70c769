WITH series AS (
    SELECT store_number, date, total_sales AS y,
        row_number() OVER (PARTITION BY store_number ORDER BY date) AS t, count(*) OVER (PARTITION BY store_number) AS n
    FROM store_weeks
),
waits AS (
    SELECT *, t - max(t) FILTER (y != 0) OVER (PARTITION BY store_number ORDER BY t) AS since_last_sale FROM series
)
SELECT store_number, count(*)::INT AS n_weeks, (count(*) FILTER (y = 0))::INT AS zero_weeks,
    (count(*) - count(since_last_sale))::INT AS leading_zeros, coalesce(max(since_last_sale), 0)::INT AS longest_pause,
    count(since_last_sale) / nullif(count(*) FILTER (y != 0), 0) AS mean_interval
FROM waits
GROUP BY store_number
