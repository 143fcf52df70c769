WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
totals AS (SELECT DISTINCT store_number, week FROM lines WHERE week IS NOT NULL),
active AS (
    SELECT store_number, min(week) AS first_week, max(week) AS last_week
    FROM totals
    GROUP BY store_number
    HAVING max(week) = (SELECT max(week) FROM totals)
),
grid AS (
    SELECT store_number,
        unnest(generate_series((SELECT min(first_week) FROM active), last_week, INTERVAL 7 DAY))::DATE AS date
    FROM active
)
SELECT g.date, count(*) AS n_stores, count(*) - count(t.week) AS n_filled
FROM grid AS g
LEFT JOIN totals AS t ON g.store_number IS NOT DISTINCT FROM t.store_number AND g.date = t.week
GROUP BY g.date
