WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
totals AS (
    SELECT brand AS unique_id, week, sum(units_sold) AS units
    FROM lines LEFT JOIN product_catalog USING (item_number)
    WHERE week IS NOT NULL
    GROUP BY ALL
),
active AS (
    SELECT unique_id, min(week) AS first_week, max(week) AS last_week
    FROM totals
    GROUP BY unique_id
    HAVING max(week) = (SELECT max(week) FROM totals)
),
grid AS (
    SELECT unique_id,
        unnest(generate_series((SELECT min(first_week) FROM active), last_week, INTERVAL 7 DAY))::DATE AS date
    FROM active
)
SELECT g.unique_id, g.date, coalesce(t.units, 0)::DOUBLE AS base_units,
    day(g.date)::INT AS day, month(g.date)::INT AS month, year(g.date)::INT AS year
FROM grid AS g
LEFT JOIN totals AS t ON g.unique_id IS NOT DISTINCT FROM t.unique_id AND g.date = t.week
