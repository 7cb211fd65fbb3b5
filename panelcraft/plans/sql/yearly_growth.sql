-- with: merge_index_history
-- Growth of both indexes from each first quarter to the next year's first quarter.
WITH q1 AS (
    SELECT line_id, CAST(substr(period, 1, 4) AS INTEGER) AS y,
           max(value) FILTER (WHERE metric = 'quantity_index') AS q,
           max(value) FILTER (WHERE metric = 'price_index') AS p
    FROM merge_index_history WHERE substr(period, 5) = '-Q1'
    GROUP BY line_id, period
),
pairs AS (
    SELECT a.line_id, a.y,
           CASE WHEN a.q IS NULL OR b.q IS NULL THEN NULL WHEN a.q = 0 THEN 0.0 ELSE (b.q - a.q) / a.q END AS qg,
           CASE WHEN a.p IS NULL OR b.p IS NULL THEN NULL WHEN a.p = 0 THEN 0.0 ELSE (b.p - a.p) / a.p END AS pg
    FROM q1 a JOIN q1 b ON a.line_id = b.line_id AND b.y = a.y + 1
)
SELECT p.line_id, CAST(p.y AS INTEGER) AS year, l.industry_name, l.indent_level, l.is_private,
       CAST(p.y AS VARCHAR) || '-Q1' AS period_start, CAST(p.y + 1 AS VARCHAR) || '-Q1' AS period_end,
       qg AS quantity_growth, pg AS price_growth,
       CASE WHEN pg IS NULL OR qg IS NULL THEN NULL WHEN pg = 0 THEN 0.0 ELSE qg / pg END AS qp_ratio,
       CASE WHEN qg IS NULL OR pg IS NULL OR qg = 0 OR pg = 0 THEN 'zero_component'
            WHEN qg > 0 AND pg > 0 THEN 'both_positive'
            WHEN qg < 0 AND pg < 0 THEN 'both_negative'
            WHEN qg < 0 AND pg > 0 THEN 'neg_num_pos_den'
            ELSE 'pos_num_neg_den' END AS qp_sign_case
FROM pairs p LEFT JOIN industry_lines l ON l.line_id = p.line_id
