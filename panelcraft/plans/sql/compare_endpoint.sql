-- with: endpoint_growth, labor_endpoint_growth
-- Start-to-end output and labor growth side by side per line.
SELECT e.line_id, e.industry_name, e.period_start, e.period_end, e.quantity_growth, e.price_growth,
       e.qp_ratio, e.qp_sign_case, b.employment_thousands_growth, b.avg_hourly_earnings_growth
FROM endpoint_growth e JOIN labor_endpoint_growth b ON b.line_id = e.line_id
