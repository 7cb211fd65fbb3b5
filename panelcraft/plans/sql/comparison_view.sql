-- with: growth_view, build_labor_panel
-- Quarterly comparison of private lines present in the crosswalk.
SELECT l.line_id AS bea_line_id, l.line_id AS bls_line_id, l.industry_name, v.period,
       v.quantity_growth, v.price_growth, b.employment_thousands_growth, b.avg_hourly_earnings_growth
FROM industry_lines l
JOIN growth_view v ON v.line_id = l.line_id
JOIN build_labor_panel b ON b.line_id = v.line_id AND b.period = v.period
WHERE l.is_private AND l.line_id IN (SELECT bea_line_id FROM line_codes)
