WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
marked AS (SELECT *, max(week) OVER (PARTITION BY store_number) = max(week) OVER () AS active FROM lines)
SELECT store_number, count(*) AS n_lines, count(*) - count(*) FILTER (isfinite(sale_dollars)) AS missing_amounts,
    sum(amount)::DOUBLE AS raw_dollars,
    coalesce(sum(amount) FILTER (week IS NULL), 0)::DOUBLE AS bad_date_dollars,
    coalesce(sum(amount) FILTER (week IS NOT NULL AND NOT active), 0)::DOUBLE AS inactive_dollars,
    coalesce(sum(amount) FILTER (week IS NOT NULL AND active), 0)::DOUBLE AS panel_dollars
FROM marked
GROUP BY store_number
