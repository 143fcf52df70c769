WITH packed AS (SELECT store_number, list(total_sales ORDER BY date) AS y FROM store_weeks GROUP BY store_number),
origins AS (SELECT *, unnest(generate_series(104, len(y) - 18)) AS o FROM packed),
steps AS (SELECT *, list_avg(y[:o]) AS mean, unnest(generate_series(1, 18)) AS h FROM origins),
errors AS (
    SELECT store_number, o, unnest([1, 2, 3, 4]) AS place,
        unnest([mean, y[o], y[o] + h * (y[o] - y[1]) / (o - 1), y[o + h - 52]]) - y[o + h] AS miss
    FROM steps
),
scores AS (
    SELECT store_number, place, count(DISTINCT o)::INT AS n_origins,
        avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse,
        mae <= min(mae) OVER (PARTITION BY store_number) + 0.001 AS ties
    FROM errors
    GROUP BY store_number, place
)
SELECT store_number, ['mean', 'naive', 'drift', 'seasonal_naive'][place] AS method, n_origins, mae, rmse,
    place = min(place) FILTER (ties) OVER (PARTITION BY store_number) AS best
FROM scores
