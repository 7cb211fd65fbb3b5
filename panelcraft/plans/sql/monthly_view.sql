-- with: labor_monthly_rollup
-- Wide monthly labor panel with registry metadata.
SELECT r.line_id, l.industry_name, l.indent_level, l.is_private, r.period_month,
       max(r.value) FILTER (WHERE r.metric = 'employment_thousands') AS employment_thousands,
       max(r.value) FILTER (WHERE r.metric = 'avg_hourly_earnings') AS avg_hourly_earnings,
       max(r.value) FILTER (WHERE r.metric = 'avg_weekly_earnings') AS avg_weekly_earnings
FROM labor_monthly_rollup r JOIN industry_lines l ON l.line_id = r.line_id
GROUP BY r.line_id, l.industry_name, l.indent_level, l.is_private, r.period_month
