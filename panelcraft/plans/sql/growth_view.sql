-- with: index_growth_observations
-- Wide quarterly output panel with registry metadata.
SELECT o.line_id, l.industry_name, l.indent_level, l.is_private, o.period,
       max(o.value) FILTER (WHERE o.metric = 'quantity_growth') AS quantity_growth,
       max(o.value) FILTER (WHERE o.metric = 'price_growth') AS price_growth,
       max(o.value) FILTER (WHERE o.metric = 'quantity_price_ratio') AS qp_ratio
FROM index_growth_observations o
JOIN industry_lines l ON l.line_id = o.line_id
WHERE o.metric IN ('quantity_growth', 'price_growth', 'quantity_price_ratio')
GROUP BY o.line_id, l.industry_name, l.indent_level, l.is_private, o.period
