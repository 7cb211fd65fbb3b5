-- with: industry_features
-- Actual-by-predicted counts of the stand-in regime predictions over every regime, zeros included.
WITH p AS (
    SELECT CASE WHEN avg_price_growth > 0.005 AND avg_quantity_growth < 0 THEN 'price_led'
                WHEN avg_quantity_growth > 0.005 AND avg_price_growth < 0.005 THEN 'quantity_led'
                ELSE 'balanced' END AS actual,
           CASE WHEN avg_price_growth > 0.01 AND avg_quantity_growth < 0 THEN 'price_led'
                WHEN avg_quantity_growth > 0.01 AND avg_price_growth < 0.01 THEN 'quantity_led'
                ELSE 'balanced' END AS predicted
    FROM industry_features
),
labels AS (SELECT DISTINCT actual AS label FROM p)
SELECT a.label AS actual, b.label AS predicted,
       (SELECT count(*) FROM p WHERE p.actual = a.label AND p.predicted = b.label) AS n
FROM labels a CROSS JOIN labels b
