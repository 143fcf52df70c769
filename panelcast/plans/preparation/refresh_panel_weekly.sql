WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
totals AS (
    SELECT 'new' AS version, store_number, week, sum(amount) AS amount FROM lines WHERE week IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'old', store_number, week, sum(amount)
    FROM lines
    WHERE week IS NOT NULL AND loaded_at < (SELECT max(loaded_at) - INTERVAL 7 DAY FROM invoice_lines)
    GROUP BY ALL
),
active AS (
    SELECT version, store_number, min(week) AS first_week, max(week) AS last_week
    FROM totals
    GROUP BY version, store_number
    QUALIFY last_week = max(last_week) OVER (PARTITION BY version)
),
grid AS (
    SELECT version, store_number, unnest(generate_series(panel_start, last_week, INTERVAL 7 DAY))::DATE AS date
    FROM (SELECT *, min(first_week) OVER (PARTITION BY version) AS panel_start FROM active)
),
compared AS (
    SELECT g.store_number, g.date,
        max(coalesce(t.amount, 0)::DOUBLE) FILTER (g.version = 'old') AS old_sales,
        max(coalesce(t.amount, 0)::DOUBLE) FILTER (g.version = 'new') AS new_sales
    FROM grid AS g
    LEFT JOIN totals AS t
        ON g.version = t.version AND g.store_number IS NOT DISTINCT FROM t.store_number AND g.date = t.week
    GROUP BY ALL
)
SELECT store_number, date,
    CASE WHEN old_sales IS NULL THEN 'insert' WHEN new_sales IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    old_sales, new_sales
FROM compared
WHERE old_sales IS DISTINCT FROM new_sales
