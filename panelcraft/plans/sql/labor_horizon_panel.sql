-- with: growth_view, build_labor_panel, labor_yearly_growth
-- The labor panel over the three horizons; spans end with the output data.
WITH bounds AS (SELECT least('2026-Q1', max(period)) AS last FROM growth_view),
rows AS (
    SELECT 'quarterly' AS horizon, line_id, CAST(NULL AS INTEGER) AS year, period AS period_start, period AS period_end,
           employment_thousands_growth, avg_hourly_earnings_growth
    FROM build_labor_panel WHERE period BETWEEN '2019-Q1' AND '2026-Q1'
    UNION ALL
    SELECT 'yearly_q1', line_id, year, period_start, period_end, employment_thousands_growth, avg_hourly_earnings_growth
    FROM labor_yearly_growth, bounds WHERE period_start >= '2019-Q1' AND period_end <= last
    UNION ALL
    SELECT 'endpoint', s.line_id, NULL, s.period, e.period,
           (e.employment_thousands - s.employment_thousands) / nullif(s.employment_thousands, 0),
           (e.avg_hourly_earnings - s.avg_hourly_earnings) / nullif(s.avg_hourly_earnings, 0)
    FROM build_labor_panel s JOIN build_labor_panel e ON e.line_id = s.line_id, bounds
    WHERE s.period = '2019-Q1' AND e.period = last
)
SELECT r.horizon, r.line_id, l.industry_name, r.year, r.period_start, r.period_end, r.employment_thousands_growth, r.avg_hourly_earnings_growth
FROM rows r LEFT JOIN industry_lines l ON l.line_id = r.line_id WHERE r.line_id <> 59
