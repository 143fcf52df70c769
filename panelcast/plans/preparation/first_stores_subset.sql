SELECT *
FROM store_weeks
QUALIFY dense_rank() OVER (ORDER BY store_number NULLS LAST) <= 10
