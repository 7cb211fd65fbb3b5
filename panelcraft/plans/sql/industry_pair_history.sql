-- with: growth_view
-- Full quarterly history of the first two indent-4 registry industries.
WITH names AS (
    SELECT industry_name FROM industry_lines WHERE indent_level = 4 ORDER BY line_id LIMIT 2
)
SELECT line_id, industry_name, period, quantity_growth, price_growth, qp_ratio
FROM growth_view WHERE industry_name IN (SELECT industry_name FROM names)
ORDER BY industry_name, period
