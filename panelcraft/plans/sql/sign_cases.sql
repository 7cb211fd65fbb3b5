-- with: growth_view
-- Sign case of each line-quarter's quantity and price growth.
SELECT line_id, period, quantity_growth, price_growth,
       CASE WHEN quantity_growth IS NULL OR price_growth IS NULL OR quantity_growth = 0 OR price_growth = 0
                 THEN 'zero_component'
            WHEN quantity_growth > 0 AND price_growth > 0 THEN 'both_positive'
            WHEN quantity_growth < 0 AND price_growth < 0 THEN 'both_negative'
            WHEN quantity_growth < 0 AND price_growth > 0 THEN 'neg_num_pos_den'
            ELSE 'pos_num_neg_den' END AS qp_sign_case
FROM growth_view
