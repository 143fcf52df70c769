WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
closing AS (SELECT date_trunc('week', max(sale_date) + 1)::DATE - 7 AS monday FROM lines),
totals AS (
    SELECT store_number, date_trunc('week', sale_date)::DATE AS monday, sum(amount) AS amount
    FROM lines
    WHERE sale_date < (SELECT monday + 7 FROM closing)
    GROUP BY ALL
),
grid AS (
    SELECT store_number, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS date
    FROM totals
    GROUP BY store_number
    HAVING max(monday) = (SELECT monday FROM closing)
)
SELECT g.store_number, g.date, coalesce(t.amount, 0)::DOUBLE AS total_sales, t.monday IS NULL AS filled
FROM grid AS g
LEFT JOIN totals AS t ON g.store_number IS NOT DISTINCT FROM t.store_number AND g.date = t.monday
