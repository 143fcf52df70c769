WITH weekly AS (
    SELECT unique_id, date, avg(base_units) AS units
    FROM product_weeks
    WHERE date IS NOT NULL AND isfinite(base_units)
    GROUP BY unique_id, date
),
steps AS (
    SELECT unique_id, list(units ORDER BY date) AS y, count(*) AS n, max(date) AS last_date,
        unnest(generate_series(1, 18))::INT AS step
    FROM weekly
    GROUP BY unique_id
),
forecasts AS (
    SELECT *, 'mean' AS method, list_avg(y) AS fc_base_units FROM steps
    UNION ALL SELECT *, 'naive', y[n] FROM steps
    UNION ALL SELECT *, 'drift', y[n] + step * (y[n] - y[1]) / (n - 1) FROM steps WHERE n > 1
    UNION ALL SELECT *, 'seasonal_naive', y[n + step - 52] FROM steps WHERE n >= 52
)
SELECT unique_id, method, step, last_date + 7 * step AS date, fc_base_units
FROM forecasts
