WITH known AS (
    SELECT unique_id, date - dayofweek(date)::INT AS week,
        avg(DISTINCT base_units) FILTER (isfinite(base_units)) AS units
    FROM product_weeks
    WHERE date IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT unique_id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS date
    FROM known
    GROUP BY unique_id
)
SELECT g.unique_id, g.date, coalesce(k.units, 0) AS base_units, k.units IS NULL AS filled,
    day(g.date)::INT AS day, month(g.date)::INT AS month, year(g.date)::INT AS year
FROM grid AS g
LEFT JOIN known AS k ON g.unique_id IS NOT DISTINCT FROM k.unique_id AND g.date = k.week
