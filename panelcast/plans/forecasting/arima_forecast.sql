WITH changes AS (
    SELECT *, total_sales - lag(total_sales, 52) OVER (PARTITION BY store_number ORDER BY date) AS change
    FROM store_weeks
),
steps AS (
    SELECT store_number, list(total_sales ORDER BY date) AS y, avg(change) AS drift, max(date) AS last_date,
        unnest(generate_series(1, 18))::INT AS step
    FROM changes
    GROUP BY store_number
)
SELECT store_number, last_date + 7 * step AS date,
    CASE WHEN len(y) >= 54 THEN y[len(y) + step - 52] + drift ELSE y[-1] END AS fc_base_units,
    CASE WHEN list_min(y) = list_max(y) THEN 'constant' WHEN len(y) >= 54 THEN 'model' ELSE 'last_value' END AS basis
FROM steps
