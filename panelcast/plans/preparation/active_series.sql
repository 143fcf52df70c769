WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
)
SELECT store_number, week AS date, count(*) AS n_lines, sum(amount)::DOUBLE AS total_sales
FROM lines
WHERE week IS NOT NULL
GROUP BY store_number, week
QUALIFY max(week) OVER (PARTITION BY store_number) = max(week) OVER ()
