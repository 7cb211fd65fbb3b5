-- with: profile_panel
-- Five largest and five smallest mean quarterly ratios of the profile lines.
WITH g AS (
    SELECT line_id, max(industry_name) AS industry_name, avg(qp_ratio) AS avg_qp_ratio,
           avg(price_growth) AS avg_price_growth,
           arg_min(CASE WHEN quantity_growth IS NULL OR price_growth IS NULL OR quantity_growth = 0 OR price_growth = 0
                             THEN 'zero_component'
                        WHEN quantity_growth > 0 AND price_growth > 0 THEN 'both_positive'
                        WHEN quantity_growth < 0 AND price_growth < 0 THEN 'both_negative'
                        WHEN quantity_growth < 0 AND price_growth > 0 THEN 'neg_num_pos_den'
                        ELSE 'pos_num_neg_den' END, period) AS first_sign_case
    FROM profile_panel GROUP BY line_id
),
r AS (SELECT * FROM g WHERE abs(avg_price_growth) >= 0.005 AND isfinite(avg_qp_ratio)),
ranked AS (
    SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY avg_qp_ratio DESC, line_id) AS INTEGER) AS rank, * FROM r
    UNION ALL
    SELECT 'bottom', CAST(row_number() OVER (ORDER BY avg_qp_ratio, line_id) AS INTEGER), * FROM r
)
SELECT side, rank, line_id, industry_name, avg_qp_ratio, avg_price_growth, first_sign_case
FROM ranked WHERE rank <= 5
