-- with: profile_panel
-- Per profile line: mean and sample volatility of price and quantity growth, mean ratio.
WITH g AS (
    SELECT line_id, industry_name,
           coalesce(avg(price_growth), 0.0) AS avg_price_growth,
           coalesce(avg(quantity_growth), 0.0) AS avg_quantity_growth,
           coalesce(stddev_samp(price_growth), 0.0) AS vol_price_growth,
           coalesce(stddev_samp(quantity_growth), 0.0) AS vol_quantity_growth,
           coalesce(avg(qp_ratio), 0.0) AS avg_qp_ratio
    FROM profile_panel WHERE price_growth IS NOT NULL AND quantity_growth IS NOT NULL
    GROUP BY line_id, industry_name
)
SELECT *, CASE WHEN avg_quantity_growth = 0 OR avg_price_growth = 0 THEN 'zero_component'
               WHEN avg_quantity_growth > 0 AND avg_price_growth > 0 THEN 'both_positive'
               WHEN avg_quantity_growth < 0 AND avg_price_growth < 0 THEN 'both_negative'
               WHEN avg_quantity_growth < 0 AND avg_price_growth > 0 THEN 'neg_num_pos_den'
               ELSE 'pos_num_neg_den' END AS qp_sign_case
FROM g
