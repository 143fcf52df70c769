WITH steps AS (
    SELECT unique_id, max(date) AS last_date, unnest(generate_series(1, 18))::INT AS step
    FROM product_weeks
    WHERE date IS NOT NULL
    GROUP BY unique_id
)
SELECT *, day(g.date)::INT AS day, month(g.date)::INT AS month, year(g.date)::INT AS year
FROM (SELECT unique_id, step, last_date + 7 * step AS date FROM steps) AS g
