-- with: build_labor_panel
-- Quarters of 2022 with both employment and hourly-wage growth known, by industry.
SELECT p.line_id, l.industry_name, p.period, p.employment_thousands_growth, p.avg_hourly_earnings_growth
FROM build_labor_panel p JOIN industry_lines l ON l.line_id = p.line_id
WHERE p.period LIKE '2022%' AND p.employment_thousands_growth IS NOT NULL
  AND p.avg_hourly_earnings_growth IS NOT NULL
ORDER BY l.industry_name, p.period
