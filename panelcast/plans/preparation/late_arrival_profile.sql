WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(date, '%m/%d/%Y')::DATE END AS sale_date,
        sale_date - dayofweek(sale_date)::INT AS week,
        CASE WHEN isfinite(sale_dollars) THEN sale_dollars::DECIMAL(38, 2) ELSE 0 END AS amount
    FROM invoice_lines
),
delays AS (
    SELECT ((loaded_at::DATE - dayofweek(loaded_at)::INT - week) // 7)::INT AS weeks_late, count(*) AS n_lines,
        count(DISTINCT [store_number]) AS n_stores, sum(amount)::DOUBLE AS dollars
    FROM lines
    WHERE week IS NOT NULL
    GROUP BY weeks_late
)
SELECT *, sum(n_lines) OVER (ORDER BY weeks_late) / sum(n_lines) OVER () AS share_loaded
FROM delays
