WITH spaced AS (
    SELECT *, date - lag(date) OVER (PARTITION BY unique_id ORDER BY date) AS days_apart,
        coalesce(isfinite(base_units) AND isfinite(random_number) AND day + month + year IS NOT NULL, false) AS complete
    FROM product_weeks
)
SELECT unique_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    count(*) - count(date) AS null_dates, count(date) - count(DISTINCT date) AS repeated_dates,
    count(*) FILTER (days_apart NOT IN (0, 7)) AS bad_steps, count(*) FILTER (NOT complete) AS missing_values,
    count(*) FILTER (day != day(date) OR month != month(date) OR year != year(date)) AS wrong_calendar,
    null_dates + repeated_dates + bad_steps + missing_values = 0 AS sound
FROM spaced
GROUP BY unique_id
