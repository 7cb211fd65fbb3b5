-- with: build_labor_panel
-- Employment and hourly-wage growth from each first quarter to the next year's first quarter.
WITH q1 AS (SELECT * FROM build_labor_panel WHERE quarter = 1)
SELECT a.line_id, a.year, l.industry_name, l.indent_level, l.is_private,
       CAST(a.year AS VARCHAR) || '-Q1' AS period_start, CAST(b.year AS VARCHAR) || '-Q1' AS period_end,
       CASE WHEN a.employment_thousands = 0 THEN NULL
            ELSE (b.employment_thousands - a.employment_thousands) / a.employment_thousands END AS employment_thousands_growth,
       CASE WHEN a.avg_hourly_earnings = 0 THEN NULL
            ELSE (b.avg_hourly_earnings - a.avg_hourly_earnings) / a.avg_hourly_earnings END AS avg_hourly_earnings_growth
FROM q1 a JOIN q1 b ON a.line_id = b.line_id AND b.year = a.year + 1
LEFT JOIN industry_lines l ON l.line_id = a.line_id
