WITH steps AS (
    SELECT store_number, max(date) AS last_date, unnest(generate_series(1, 18))::INT AS step
    FROM store_weeks
    GROUP BY store_number
)
SELECT store_number, step, last_date + 7 * (step - 1) AS date, last_date + 7 * step AS forecast_week
FROM steps
