-- with: yearly_growth, labor_yearly_growth
-- Q1-to-Q1 output and labor growth side by side per line and year.
SELECT y.line_id, y.year, y.industry_name, y.quantity_growth, y.price_growth, y.qp_ratio, y.qp_sign_case,
       b.employment_thousands_growth, b.avg_hourly_earnings_growth
FROM yearly_growth y JOIN labor_yearly_growth b ON b.line_id = y.line_id AND b.year = y.year
