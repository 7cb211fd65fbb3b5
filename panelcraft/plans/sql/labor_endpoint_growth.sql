-- with: build_labor_panel
-- Employment and hourly-wage change per line between 2019-Q1 and 2026-Q1.
WITH a AS (SELECT * FROM build_labor_panel WHERE period = '2019-Q1'),
     b AS (SELECT * FROM build_labor_panel WHERE period = '2026-Q1')
SELECT a.line_id, l.industry_name, l.indent_level, l.is_private,
       '2019-Q1' AS period_start, '2026-Q1' AS period_end,
       CASE WHEN a.employment_thousands = 0 THEN NULL
            ELSE (b.employment_thousands - a.employment_thousands) / a.employment_thousands END AS employment_thousands_growth,
       CASE WHEN a.avg_hourly_earnings = 0 THEN NULL
            ELSE (b.avg_hourly_earnings - a.avg_hourly_earnings) / a.avg_hourly_earnings END AS avg_hourly_earnings_growth
FROM a JOIN b ON a.line_id = b.line_id
LEFT JOIN industry_lines l ON l.line_id = a.line_id
