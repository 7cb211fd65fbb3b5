-- with: merge_index_history
-- Growth of both indexes between 2019-Q1 and 2026-Q1, with ratio and sign case.
WITH ends AS (
    SELECT line_id,
           max(value) FILTER (WHERE metric = 'quantity_index' AND period = '2019-Q1') AS q0,
           max(value) FILTER (WHERE metric = 'quantity_index' AND period = '2026-Q1') AS q1,
           max(value) FILTER (WHERE metric = 'price_index' AND period = '2019-Q1') AS p0,
           max(value) FILTER (WHERE metric = 'price_index' AND period = '2026-Q1') AS p1
    FROM merge_index_history WHERE period IN ('2019-Q1', '2026-Q1')
    GROUP BY line_id
),
g AS (
    SELECT line_id,
           CASE WHEN q0 = 0 THEN 0.0 ELSE (q1 - q0) / q0 END AS qg,
           CASE WHEN p0 IS NULL OR p1 IS NULL THEN NULL WHEN p0 = 0 THEN 0.0 ELSE (p1 - p0) / p0 END AS pg
    FROM ends WHERE q0 IS NOT NULL AND q1 IS NOT NULL
)
SELECT g.line_id, l.industry_name, l.indent_level, l.is_private,
       '2019-Q1' AS period_start, '2026-Q1' AS period_end,
       qg AS quantity_growth, pg AS price_growth,
       CASE WHEN pg IS NULL THEN NULL WHEN pg = 0 THEN 0.0 ELSE qg / pg END AS qp_ratio,
       CASE WHEN qg IS NULL OR pg IS NULL OR qg = 0 OR pg = 0 THEN 'zero_component'
            WHEN qg > 0 AND pg > 0 THEN 'both_positive'
            WHEN qg < 0 AND pg < 0 THEN 'both_negative'
            WHEN qg < 0 AND pg > 0 THEN 'neg_num_pos_den'
            ELSE 'pos_num_neg_den' END AS qp_sign_case
FROM g LEFT JOIN industry_lines l ON l.line_id = g.line_id
