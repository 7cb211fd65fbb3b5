-- with: industry_features, growth_regime
-- Legend of the regime grouping: size, mean unscaled features and rule-based label.
WITH ids AS (
    SELECT growth_regime, CAST(row_number() OVER (ORDER BY growth_regime) - 1 AS INTEGER) AS cluster_id
    FROM (SELECT DISTINCT growth_regime FROM growth_regime)
),
g AS (
    SELECT i.cluster_id, count(*) AS n_industries,
           avg(f.avg_price_growth) AS ap, avg(f.avg_quantity_growth) AS aq,
           avg(f.vol_price_growth) AS vp, avg(f.vol_quantity_growth) AS vq
    FROM industry_features f
    JOIN growth_regime r ON r.line_id = f.line_id AND r.industry_name = f.industry_name
    JOIN ids i ON i.growth_regime = r.growth_regime
    GROUP BY i.cluster_id
)
SELECT cluster_id,
       CASE WHEN (vp + vq) / 2 > 0.03 THEN 'high_volatility'
            WHEN ap > aq AND ap > 0.005 THEN 'price_dominant'
            WHEN aq > ap AND aq > 0.005 THEN 'quantity_dominant'
            ELSE 'stable_growth' END AS cluster_label,
       n_industries, ap AS avg_price_growth, aq AS avg_quantity_growth,
       vp AS vol_price_growth, vq AS vol_quantity_growth
FROM g
