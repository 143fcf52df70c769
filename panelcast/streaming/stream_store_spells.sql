WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
sale_days AS (
    SELECT store_number, sale_date, count(*) AS n_lines,
        sale_date - lag(sale_date) OVER (PARTITION BY store_number ORDER BY sale_date) AS pause
    FROM lines
    WHERE sale_date IS NOT NULL
    GROUP BY store_number, sale_date
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 28) OVER (PARTITION BY store_number ORDER BY sale_date) AS spell FROM sale_days
)
SELECT store_number, min(sale_date) AS first_date, max(sale_date) AS last_date, sum(n_lines)::BIGINT AS n_lines,
    (SELECT max(sale_date) FROM lines) - max(sale_date) <= 28 AS ongoing
FROM numbered
GROUP BY store_number, spell
