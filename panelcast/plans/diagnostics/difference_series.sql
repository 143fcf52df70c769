WITH series AS (
    SELECT store_number, date, total_sales AS y,
        row_number() OVER (PARTITION BY store_number ORDER BY date) AS t, count(*) OVER (PARTITION BY store_number) AS n
    FROM store_weeks
),
yearly AS (
    SELECT *, y::DECIMAL(38, 2) - lag(y::DECIMAL(38, 2), 52) OVER (PARTITION BY store_number ORDER BY t) AS change
    FROM series
)
SELECT store_number, date, t::INT AS t, ((t - 1) % 52 + 1)::INT AS season,
    (y::DECIMAL(38, 2) - lag(y::DECIMAL(38, 2)) OVER weeks_in_order)::DOUBLE AS diff_1,
    change::DOUBLE AS diff_52, (change - lag(change) OVER weeks_in_order)::DOUBLE AS diff_both
FROM yearly
WINDOW weeks_in_order AS (PARTITION BY store_number ORDER BY date)
