WITH marked AS (
    SELECT *,
        coalesce(isfinite(base_units) AND isfinite(random_number) AND day + month + year IS NOT NULL, false) AS usable
    FROM product_weeks
),
screened AS (
    SELECT unique_id, count(*) FILTER (usable) AS n_obs,
        count(DISTINCT base_units) FILTER (usable) <= 1 AS constant_target,
        list_where(['day', 'month', 'year', 'random_number'], [
            count(DISTINCT day) FILTER (usable) <= 1, count(DISTINCT month) FILTER (usable) <= 1,
            count(DISTINCT year) FILTER (usable) <= 1, count(DISTINCT random_number) FILTER (usable) <= 1
        ]) AS constant_regressors
    FROM marked
    GROUP BY unique_id
)
SELECT *, n_obs <= 5 - len(constant_regressors) AS too_short, n_obs > 104 AS seasonal_allowed
FROM screened
