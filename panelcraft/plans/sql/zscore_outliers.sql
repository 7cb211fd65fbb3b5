-- with: growth_view
-- Price growth more than 1.5 sample deviations from the panel mean.
WITH s AS (
    SELECT avg(price_growth) AS m, stddev_samp(price_growth) AS sd FROM growth_view
)
SELECT v.line_id, v.period, v.price_growth AS value,
       coalesce(s.sd > 0 AND abs(v.price_growth - s.m) / s.sd > 1.5, false) AS is_outlier
FROM growth_view v CROSS JOIN s
