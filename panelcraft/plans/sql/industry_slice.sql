-- with: growth_view
-- Rows of the indent-4 registry industries in 2019-Q1..2026-Q1.
SELECT line_id, industry_name, period, quantity_growth, price_growth, qp_ratio
FROM growth_view
WHERE period BETWEEN '2019-Q1' AND '2026-Q1'
  AND industry_name IN (SELECT industry_name FROM industry_lines WHERE indent_level = 4)
