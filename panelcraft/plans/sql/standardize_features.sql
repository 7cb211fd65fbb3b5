-- with: industry_features
-- The five features centred and divided by their population standard deviation.
WITH s AS (
    SELECT avg(avg_price_growth) AS m1, stddev_pop(avg_price_growth) AS s1,
           avg(avg_quantity_growth) AS m2, stddev_pop(avg_quantity_growth) AS s2,
           avg(vol_price_growth) AS m3, stddev_pop(vol_price_growth) AS s3,
           avg(vol_quantity_growth) AS m4, stddev_pop(vol_quantity_growth) AS s4,
           avg(avg_qp_ratio) AS m5, stddev_pop(avg_qp_ratio) AS s5
    FROM industry_features
)
SELECT f.line_id, f.industry_name,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (avg_price_growth - m1) / s1 END AS z_avg_price_growth,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (avg_quantity_growth - m2) / s2 END AS z_avg_quantity_growth,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (vol_price_growth - m3) / s3 END AS z_vol_price_growth,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (vol_quantity_growth - m4) / s4 END AS z_vol_quantity_growth,
       CASE WHEN s5 = 0 THEN 0.0 ELSE (avg_qp_ratio - m5) / s5 END AS z_avg_qp_ratio
FROM industry_features f CROSS JOIN s
