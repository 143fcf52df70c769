WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
totals AS (
    SELECT store_number, category, week, sum(amount) AS amount, sum(units_sold) AS units
    FROM lines LEFT JOIN product_catalog USING (item_number)
    WHERE week IS NOT NULL
    GROUP BY ALL
),
active AS (
    SELECT store_number, category, min(week) AS first_week, max(week) AS last_week
    FROM totals
    GROUP BY store_number, category
    HAVING max(week) = (SELECT max(week) FROM totals)
),
grid AS (
    SELECT store_number, category,
        unnest(generate_series((SELECT min(first_week) FROM active), last_week, INTERVAL 7 DAY))::DATE AS date
    FROM active
)
SELECT g.store_number, g.category, g.date,
    coalesce(t.amount, 0)::DOUBLE AS total_sales, coalesce(t.units, 0)::BIGINT AS base_units
FROM grid AS g
LEFT JOIN totals AS t
    ON g.store_number IS NOT DISTINCT FROM t.store_number AND g.category IS NOT DISTINCT FROM t.category
    AND g.date = t.week
