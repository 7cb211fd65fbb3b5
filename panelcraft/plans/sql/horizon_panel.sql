-- with: growth_view, yearly_growth, merge_index_history
-- Profile excl_trust_funds, 2019-Q1 to 2026-Q1 clamped to the data, all three horizons stacked.
WITH eff AS (SELECT least('2026-Q1', max(period)) AS e FROM growth_view),
sc AS (
    SELECT 'quarterly' AS horizon, line_id, industry_name, CAST(NULL AS INTEGER) AS year,
           period AS period_start, period AS period_end, quantity_growth, price_growth, qp_ratio
    FROM growth_view WHERE period >= '2019-Q1' AND period <= (SELECT e FROM eff)
    UNION ALL
    SELECT 'yearly_q1', line_id, industry_name, year, period_start, period_end,
           quantity_growth, price_growth, qp_ratio
    FROM yearly_growth WHERE period_start >= '2019-Q1' AND period_end <= (SELECT e FROM eff)
    UNION ALL
    SELECT 'endpoint', g.line_id, l.industry_name, CAST(NULL AS INTEGER), '2019-Q1', (SELECT e FROM eff),
           g.qg, g.pg, CASE WHEN g.pg IS NULL THEN NULL WHEN g.pg = 0 THEN 0.0 ELSE g.qg / g.pg END
    FROM (
        SELECT line_id,
               CASE WHEN q0 = 0 THEN 0.0 ELSE (q1 - q0) / q0 END AS qg,
               CASE WHEN p0 IS NULL OR p1 IS NULL THEN NULL WHEN p0 = 0 THEN 0.0 ELSE (p1 - p0) / p0 END AS pg
        FROM (
            SELECT line_id,
                   max(value) FILTER (WHERE metric = 'quantity_index' AND period = '2019-Q1') AS q0,
                   max(value) FILTER (WHERE metric = 'quantity_index' AND period = (SELECT e FROM eff)) AS q1,
                   max(value) FILTER (WHERE metric = 'price_index' AND period = '2019-Q1') AS p0,
                   max(value) FILTER (WHERE metric = 'price_index' AND period = (SELECT e FROM eff)) AS p1
            FROM merge_index_history GROUP BY line_id
        ) WHERE q0 IS NOT NULL AND q1 IS NOT NULL
    ) g LEFT JOIN industry_lines l ON l.line_id = g.line_id
)
SELECT horizon, line_id, industry_name, year, period_start, period_end, quantity_growth, price_growth, qp_ratio,
       CASE WHEN quantity_growth IS NULL OR price_growth IS NULL OR quantity_growth = 0 OR price_growth = 0
                 THEN 'zero_component'
            WHEN quantity_growth > 0 AND price_growth > 0 THEN 'both_positive'
            WHEN quantity_growth < 0 AND price_growth < 0 THEN 'both_negative'
            WHEN quantity_growth < 0 AND price_growth > 0 THEN 'neg_num_pos_den'
            ELSE 'pos_num_neg_den' END AS qp_sign_case
FROM sc WHERE line_id <> 59
