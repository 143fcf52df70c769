WITH totals AS (
    SELECT l_suppkey, l_shipdate::DATE - dayofweek(l_shipdate)::INT AS week,
        sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS amount
    FROM lineitem
    WHERE l_shipdate IS NOT NULL
    GROUP BY ALL
),
active AS (
    SELECT l_suppkey, min(week) AS first_week, max(week) AS last_week
    FROM totals
    GROUP BY l_suppkey
    HAVING max(week) = (SELECT max(week) FROM totals)
),
grid AS (
    SELECT l_suppkey,
        unnest(generate_series((SELECT min(first_week) FROM active), last_week, INTERVAL 7 DAY))::DATE AS date
    FROM active
)
SELECT g.l_suppkey, g.date, coalesce(t.amount, 0) AS total_sales,
    day(g.date)::INT AS day, month(g.date)::INT AS month, year(g.date)::INT AS year
FROM grid AS g
LEFT JOIN totals AS t ON g.l_suppkey IS NOT DISTINCT FROM t.l_suppkey AND g.date = t.week
