WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
first_seen AS (SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_loaded_at FROM lines GROUP BY ALL)
SELECT store_number, week AS date, sum(amount)::DOUBLE AS total_sales, count(*) AS n_lines
FROM first_seen
WHERE first_loaded_at < week + 14 AND week + 14 <= (SELECT max(loaded_at) FROM invoice_lines)
GROUP BY store_number, week
