WITH lines AS (
    SELECT store_number, item_number, units_sold, try_strptime(date, '%m/%d/%Y')::DATE AS day
    FROM invoice_lines
    WHERE regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(date, '0000')
),
weekly AS (
    SELECT store_number, item_number, day - dayofweek(day)::INT AS week, sum(units_sold)::DOUBLE AS units
    FROM lines
    WHERE day IS NOT NULL
    GROUP BY ALL
),
active AS (
    SELECT *, min(week) OVER (PARTITION BY store_number) AS opened
    FROM weekly
    QUALIFY max(week) OVER (PARTITION BY store_number) = max(week) OVER ()
),
demands AS (
    SELECT *, (week - coalesce(lag(week) OVER series, opened - 7)) / 7 AS waited
    FROM active
    WHERE units > 0
    WINDOW series AS (PARTITION BY store_number, item_number ORDER BY week)
)
SELECT store_number, item_number, count(*)::INT AS n_demands, max(week) AS last_demand,
    list_reduce(list(units ORDER BY week), lambda so_far, next: so_far + (next - so_far) / 10) AS demand_size,
    list_reduce(list(waited ORDER BY week), lambda so_far, next: so_far + (next - so_far) / 10) AS demand_interval,
    demand_size / demand_interval AS fc_base_units
FROM demands
GROUP BY store_number, item_number
