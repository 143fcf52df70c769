WITH RECURSIVE weekly AS (
    SELECT unique_id, date, avg(base_units) AS units
    FROM product_weeks
    WHERE date IS NOT NULL AND isfinite(base_units)
    GROUP BY unique_id, date
),
steps AS (
    SELECT unique_id, 0 AS step, max(date) AS date, list(units ORDER BY date)[-8:] AS recent
    FROM weekly
    GROUP BY unique_id
    HAVING count(*) >= 8
    UNION ALL
    SELECT unique_id, step + 1, date + 7, list_append(recent[2:], list_avg(recent)) FROM steps WHERE step < 18
)
SELECT unique_id, step, date, recent[-1] AS fc_base_units
FROM steps
WHERE step > 0
