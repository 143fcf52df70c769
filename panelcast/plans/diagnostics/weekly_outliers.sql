WITH levels AS (
    SELECT store_number, date, total_sales,
        median(total_sales) OVER (PARTITION BY store_number ORDER BY date ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
            AS local_level
    FROM store_weeks
),
spreads AS (SELECT *, median(abs(total_sales - local_level)) OVER (PARTITION BY store_number) AS spread FROM levels)
SELECT store_number, date, total_sales, local_level, (total_sales - local_level) / spread AS score
FROM spreads
WHERE spread > 0 AND abs(total_sales - local_level) > 6 * spread + 0.001
