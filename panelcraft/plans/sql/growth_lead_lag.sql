-- with: growth_view, build_labor_panel
-- Correlation of output growth with the labor growth of the same line up to four quarters later.
WITH output AS (
    SELECT line_id, industry_name, quantity_growth, price_growth,
           CAST(substr(period, 1, 4) AS INTEGER) * 4 + CAST(substr(period, 7, 1) AS INTEGER) AS q
    FROM growth_view WHERE period BETWEEN '2019-Q1' AND '2026-Q1'
),
labor AS (
    SELECT line_id, employment_thousands_growth AS jobs, avg_hourly_earnings_growth AS wages, year * 4 + quarter AS q
    FROM build_labor_panel WHERE period BETWEEN '2019-Q1' AND '2026-Q1'
),
matched AS (
    SELECT o.line_id, o.industry_name, CAST(l.q - o.q AS INTEGER) AS lag, pair,
           CASE pair WHEN 'price_wage' THEN o.price_growth ELSE o.quantity_growth END AS x,
           CASE pair WHEN 'price_wage' THEN l.wages ELSE l.jobs END AS y
    FROM output o JOIN labor l ON l.line_id = o.line_id AND l.q - o.q BETWEEN 0 AND 4
    CROSS JOIN (VALUES ('price_wage'), ('quantity_employment')) v(pair)
)
SELECT line_id, pair, lag, max(industry_name) AS industry_name, CAST(count(*) AS INTEGER) AS n_quarters,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM matched WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY line_id, pair, lag
