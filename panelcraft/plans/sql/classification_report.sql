-- with: industry_features
-- Report of stand-in regime predictions: rules at 0.005 thresholds as actual, at 0.01 as predicted.
WITH p AS (
    SELECT CASE WHEN avg_price_growth > 0.005 AND avg_quantity_growth < 0 THEN 'price_led'
                WHEN avg_quantity_growth > 0.005 AND avg_price_growth < 0.005 THEN 'quantity_led'
                ELSE 'balanced' END AS actual,
           CASE WHEN avg_price_growth > 0.01 AND avg_quantity_growth < 0 THEN 'price_led'
                WHEN avg_quantity_growth > 0.01 AND avg_price_growth < 0.01 THEN 'quantity_led'
                ELSE 'balanced' END AS predicted
    FROM industry_features
),
classes AS (SELECT actual AS label FROM p UNION SELECT predicted FROM p),
per AS (
    SELECT c.label,
           (SELECT count(*) FROM p WHERE actual = c.label AND predicted = c.label) AS tp,
           (SELECT count(*) FROM p WHERE predicted = c.label) AS npred,
           (SELECT count(*) FROM p WHERE actual = c.label) AS support
    FROM classes c
),
m AS (
    SELECT label,
           CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
           support
    FROM per
),
f AS (
    SELECT label, precision, recall,
           CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1_score,
           support
    FROM m
)
SELECT label, precision, recall, f1_score, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, (SELECT count(*) FILTER (WHERE actual = predicted) / count(*) FROM p),
       (SELECT count(*) FROM p)
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), (SELECT count(*) FROM p) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1_score * support) / sum(support), (SELECT count(*) FROM p) FROM f
