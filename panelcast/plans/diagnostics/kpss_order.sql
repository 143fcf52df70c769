WITH lagged AS (
    SELECT store_number, date, total_sales AS y, lag(y) OVER weeks_in_order AS y1, lag(y, 2) OVER weeks_in_order AS y2
    FROM store_weeks
    WINDOW weeks_in_order AS (PARTITION BY store_number ORDER BY date)
),
stages AS (
    SELECT store_number, date, unnest([0, 1, 2]) AS stage, unnest([y, y - y1, y - 2 * y1 + y2]) AS v FROM lagged
),
centred AS (
    SELECT *, v - avg(v) OVER whole AS e, floor(3 * sqrt(count(v) OVER whole) / 13)::INT AS max_lag
    FROM stages
    WINDOW whole AS (PARTITION BY store_number, stage)
),
terms AS (
    SELECT *, sum(e) OVER ordered AS running, list(e) OVER (ordered ROWS max_lag PRECEDING) AS recent
    FROM centred
    WINDOW ordered AS (PARTITION BY store_number, stage ORDER BY date)
),
tests AS (
    SELECT store_number, stage,
        CASE WHEN max(v) - min(v) > 0.005 THEN sum(running ** 2) / count(v) / sum(
            2 * e * list_sum([earlier * (1 - (j - 1) / (max_lag + 1)) FOR earlier, j IN list_reverse(recent)]) - e * e
        ) ELSE 0 END AS kpss
    FROM terms
    GROUP BY store_number, stage
)
SELECT store_number, max(kpss) FILTER (stage = 0) AS kpss_0, max(kpss) FILTER (stage = 1) AS kpss_1,
    max(kpss) FILTER (stage = 2) AS kpss_2, coalesce(min(stage) FILTER (kpss <= 0.463), 2) AS d
FROM tests
GROUP BY store_number
