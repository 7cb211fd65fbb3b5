-- with: growth_view, build_labor_panel
-- Output and labor growth side by side per line and quarter.
SELECT v.line_id, v.period, v.industry_name, v.quantity_growth, v.price_growth, v.qp_ratio,
       b.employment_thousands_growth, b.avg_hourly_earnings_growth
FROM growth_view v JOIN build_labor_panel b ON b.line_id = v.line_id AND b.period = v.period
