-- with: growth_view
-- Private industry quarters with rising prices and falling real output.
SELECT line_id, industry_name, period, price_growth, quantity_growth, price_growth - quantity_growth AS gap
FROM growth_view
WHERE is_private AND price_growth > 0 AND quantity_growth < 0
ORDER BY gap DESC, line_id, period
