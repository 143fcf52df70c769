WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
)
SELECT date,
    CASE WHEN coalesce(date, '') = '' THEN 'missing'
        WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'no_such_day'
        ELSE 'wrong_form' END AS reason,
    count(*) AS n_lines, count(DISTINCT [store_number]) AS n_stores, sum(amount)::DOUBLE AS dollars
FROM lines
WHERE sale_date IS NULL
GROUP BY date
