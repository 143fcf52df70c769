WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
marked AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY line_id
        ORDER BY loaded_at DESC, CASE WHEN isfinite(sale_dollars) THEN sale_dollars END DESC NULLS LAST,
            store_number DESC NULLS LAST, date DESC NULLS LAST
    ) AS is_current
    FROM lines
)
SELECT store_number, week AS date, coalesce(sum(amount) FILTER (is_current), 0)::DOUBLE AS total_sales,
    count(*) FILTER (is_current) AS n_lines, sum(amount)::DOUBLE AS delivered_sales,
    count(*) FILTER (NOT is_current) AS superseded
FROM marked
WHERE week IS NOT NULL
GROUP BY store_number, week
