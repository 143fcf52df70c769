SELECT store_number, count(*) AS n_rows, max(date) AS last_date
FROM store_weeks
GROUP BY store_number
