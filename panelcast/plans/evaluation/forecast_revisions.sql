WITH issued AS (
    FROM (
        FROM forecast_log
        QUALIFY row_number() OVER (PARTITION BY store_number, origin_date, date ORDER BY written_at DESC) = 1
    )
    WHERE isfinite(fc_base_units)
)
SELECT f.store_number, f.date, f.origin_date, max(p.origin_date) AS previous_origin, f.fc_base_units,
    arg_max(p.fc_base_units, p.origin_date) AS previous_units, f.fc_base_units - previous_units AS revision,
    revision / nullif(abs(previous_units), 0) AS revision_share
FROM issued AS f
JOIN issued AS p
    ON f.store_number IS NOT DISTINCT FROM p.store_number AND f.date = p.date AND p.origin_date < f.origin_date
GROUP BY f.store_number, f.date, f.origin_date, f.fc_base_units
