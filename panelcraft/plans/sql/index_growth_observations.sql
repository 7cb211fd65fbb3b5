-- with: merge_index_history
-- Quarter-on-quarter growth of both indexes and their ratio, long, beside the index rows.
WITH levels AS (
    SELECT line_id, period, metric, value FROM merge_index_history
    WHERE metric IN ('quantity_index', 'price_index')
),
wide AS (
    SELECT line_id, period,
           max(value) FILTER (WHERE metric = 'quantity_index') AS q,
           max(value) FILTER (WHERE metric = 'price_index') AS p
    FROM levels GROUP BY line_id, period
),
complete_lines AS (
    SELECT line_id FROM wide GROUP BY line_id HAVING count(q) > 0 AND count(p) > 0
),
seq AS (
    SELECT w.*,
           row_number() OVER (PARTITION BY line_id ORDER BY period) AS rn,
           last_value(q IGNORE NULLS) OVER (PARTITION BY line_id ORDER BY period
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pq,
           last_value(p IGNORE NULLS) OVER (PARTITION BY line_id ORDER BY period
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pp
    FROM wide w WHERE line_id IN (SELECT line_id FROM complete_lines)
),
growth AS (
    SELECT line_id, period,
           CASE WHEN rn = 1 THEN 0.0 WHEN pq IS NULL OR pq = 0 THEN NULL
                WHEN q IS NULL THEN 0.0 ELSE q / pq - 1 END AS qg,
           CASE WHEN rn = 1 THEN 0.0 WHEN pp IS NULL OR pp = 0 THEN NULL
                WHEN p IS NULL THEN 0.0 ELSE p / pp - 1 END AS pg
    FROM seq
)
SELECT line_id, period, metric, value FROM levels
UNION ALL
SELECT line_id, period, 'quantity_growth', qg FROM growth WHERE qg IS NOT NULL
UNION ALL
SELECT line_id, period, 'price_growth', pg FROM growth WHERE pg IS NOT NULL
UNION ALL
SELECT line_id, period, 'quantity_price_ratio', qg / pg FROM growth
WHERE qg IS NOT NULL AND pg IS NOT NULL AND pg <> 0
