WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
gaps AS (
    SELECT *, (week - lag(week) OVER (PARTITION BY store_number ORDER BY week)) // 7 - 1 AS gap
    FROM (SELECT DISTINCT store_number, week FROM lines WHERE week IS NOT NULL)
),
stores AS (
    SELECT store_number, min(week) AS first_week, max(week) AS last_week, count(*)::INT AS weeks_with_rows,
        coalesce(max(gap), 0)::INT AS longest_gap, (((SELECT max(week) FROM gaps) - max(week)) // 7)::INT AS idle_weeks
    FROM gaps
    GROUP BY store_number
)
SELECT *, idle_weeks = 0 AS active, (SELECT min(first_week) FROM stores WHERE idle_weeks = 0) AS panel_start
FROM stores
