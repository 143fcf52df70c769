WITH extended AS (
    SELECT store_number, date, total_sales FROM store_weeks
    UNION ALL
    SELECT store_number, max(date) + 7 * unnest(generate_series(1, 18))::INT, NULL
    FROM store_weeks
    GROUP BY store_number
)
SELECT e.store_number, e.date, e.total_sales,
    coalesce(max(p.discount_pct), 0) AS discount_pct, count(p.promo_id)::INT AS n_promotions
FROM extended AS e
LEFT JOIN (FROM store_promotions WHERE isfinite(discount_pct)) AS p
    ON e.store_number IS NOT DISTINCT FROM p.store_number AND e.date BETWEEN p.start_date AND p.end_date
GROUP BY e.store_number, e.date, e.total_sales
