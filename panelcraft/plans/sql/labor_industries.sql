-- with: labor_monthly_rollup
-- Registry rows of the lines that have labor data.
SELECT * FROM industry_lines WHERE line_id IN (SELECT line_id FROM labor_monthly_rollup)
