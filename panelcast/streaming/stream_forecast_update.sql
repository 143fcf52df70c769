WITH smoothed AS (
    SELECT store_number, count(*) AS n_obs, max(date) + 7 AS next_date,
        list_reduce(
            list([total_sales, 0] ORDER BY date),
            lambda state, seen: [state[1] + 0.3 * (seen[1] - state[1]), state[2] + (seen[1] - state[1]) ** 2]
        ) AS final
    FROM store_weeks
    GROUP BY store_number
)
SELECT store_number, n_obs, next_date AS date, final[1] AS fc_base_units, sqrt(final[2] / nullif(n_obs - 1, 0)) AS rmse
FROM smoothed
