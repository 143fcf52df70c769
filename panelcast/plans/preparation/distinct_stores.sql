SELECT store_number, count(*) AS n_lines
FROM invoice_lines
GROUP BY store_number
