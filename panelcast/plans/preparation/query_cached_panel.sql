WITH loads AS (
    SELECT 1 AS load_no, * FROM store_weeks WHERE date < (SELECT max(date) FROM store_weeks)
    UNION ALL
    SELECT 2 AS load_no, * FROM store_weeks
),
years AS (
    SELECT load_no, store_number, year, count(*) AS n_weeks, max(date) AS last_date,
        sum(round(total_sales * 100)) / 100 AS total_sales
    FROM loads
    GROUP BY load_no, store_number, year
)
SELECT *, rank() OVER (PARTITION BY load_no, year ORDER BY total_sales DESC) AS sales_rank
FROM years
