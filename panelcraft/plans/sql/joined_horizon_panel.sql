-- with: horizon_panel, labor_horizon_panel
-- Output and labor growth of the spans that both panels have.
SELECT o.horizon, o.line_id, o.industry_name, o.year, o.period_start, o.period_end, o.quantity_growth, o.price_growth,
       o.qp_ratio, o.qp_sign_case, l.employment_thousands_growth, l.avg_hourly_earnings_growth
FROM horizon_panel o
JOIN labor_horizon_panel l ON l.horizon = o.horizon AND l.line_id = o.line_id AND l.period_start = o.period_start AND l.period_end = o.period_end
