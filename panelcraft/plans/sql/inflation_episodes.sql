-- with: growth_view, build_labor_panel
-- Runs of consecutive quarters in which a line's prices grew by more than 0.5%.
WITH rising AS (
    SELECT g.line_id, g.industry_name, g.period, g.price_growth, g.quantity_growth,
           l.employment_thousands_growth AS jobs, l.avg_hourly_earnings_growth AS wages,
           CAST(substr(g.period, 1, 4) AS INTEGER) * 4 + CAST(substr(g.period, 7, 1) AS INTEGER) AS q
    FROM growth_view g LEFT JOIN build_labor_panel l ON l.line_id = g.line_id AND l.period = g.period
    WHERE g.period BETWEEN '2019-Q1' AND '2026-Q1' AND g.price_growth > 0.005
),
opened AS (
    SELECT *, CASE WHEN lag(q) OVER w = q - 1 THEN 0 ELSE 1 END AS opens FROM rising WINDOW w AS (PARTITION BY line_id ORDER BY q)
),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY line_id ORDER BY q) AS run FROM opened)
SELECT line_id, max(industry_name) AS industry_name, min(period) AS first_period, max(period) AS last_period,
       CAST(count(*) AS INTEGER) AS n_quarters, product(1 + price_growth) - 1 AS price_change,
       CASE WHEN count(quantity_growth) = count(*) THEN product(1 + quantity_growth) - 1 END AS quantity_change,
       CASE WHEN count(jobs) = count(*) THEN product(1 + jobs) - 1 END AS employment_change,
       CASE WHEN count(wages) = count(*) THEN product(1 + wages) - 1 END AS wage_change
FROM runs GROUP BY line_id, run
