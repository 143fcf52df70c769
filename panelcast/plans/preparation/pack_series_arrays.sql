SELECT store_number, count(*)::INT AS n_obs, list(date ORDER BY date) AS dates,
    list(total_sales ORDER BY date) AS sales,
    list([day, month, year, random_number]::DOUBLE[] ORDER BY date) AS regressors
FROM store_weeks
GROUP BY store_number
