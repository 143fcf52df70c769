WITH series AS (
    SELECT store_number, date, total_sales AS y,
        row_number() OVER (PARTITION BY store_number ORDER BY date) AS t, count(*) OVER (PARTITION BY store_number) AS n
    FROM store_weeks
),
trends AS (
    SELECT *, ((t - 1) % 52 + 1)::INT AS season,
        CASE WHEN t BETWEEN 27 AND n - 26 THEN (
            avg(y) OVER (PARTITION BY store_number ORDER BY t ROWS BETWEEN 26 PRECEDING AND 25 FOLLOWING)
            + avg(y) OVER (PARTITION BY store_number ORDER BY t ROWS BETWEEN 25 PRECEDING AND 26 FOLLOWING)
        ) / 2 END AS trend
    FROM series
),
parts AS (
    SELECT store_number, y - trend AS z, z - avg(z) OVER (PARTITION BY store_number, season) AS remainder FROM trends
)
SELECT store_number, count(*)::INT AS n_obs,
    CASE WHEN count(*) > 156 AND max(z) - min(z) > 1e-6 THEN 1 - var_pop(remainder) / var_pop(z) END AS strength,
    CASE WHEN strength > 0.64 THEN 1 ELSE 0 END AS sd
FROM parts
GROUP BY store_number
