-- with: growth_view
-- Distinct quarters of the output panel and the effective end for 2026-Q1.
SELECT DISTINCT period, (SELECT least('2026-Q1', max(period)) FROM growth_view) AS effective_end
FROM growth_view
