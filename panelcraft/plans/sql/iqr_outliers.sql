-- with: growth_view
-- Price growth outside the interquartile fences (k = 1.5) of the whole panel.
WITH q AS (
    SELECT quantile_cont(price_growth, 0.25) AS q1, quantile_cont(price_growth, 0.75) AS q3
    FROM growth_view WHERE price_growth IS NOT NULL
)
SELECT v.line_id, v.period, v.price_growth AS value, q.q1, q.q3,
       coalesce(q.q3 <> q.q1 AND (v.price_growth < q.q1 - 1.5 * (q.q3 - q.q1)
                                  OR v.price_growth > q.q3 + 1.5 * (q.q3 - q.q1)), false) AS is_outlier
FROM growth_view v CROSS JOIN q
