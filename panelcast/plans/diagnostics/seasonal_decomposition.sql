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
patterns AS (
    SELECT store_number, season, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY store_number) AS seasonal
    FROM trends
    WHERE n >= 104
    GROUP BY store_number, season
)
SELECT t.store_number, t.date, t.season, t.trend, p.seasonal, t.y - t.trend - p.seasonal AS remainder
FROM trends AS t
JOIN patterns AS p ON t.store_number IS NOT DISTINCT FROM p.store_number AND t.season = p.season
