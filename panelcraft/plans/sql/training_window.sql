-- with: yearly_growth
-- Q1-to-Q1 price growth history per industry name, cut at the latest first quarter up to 2026-Q1.
WITH h AS (
    SELECT industry_name, period_end AS period, price_growth AS value
    FROM yearly_growth
    WHERE line_id <> 59 AND period_start >= '2019-Q1' AND period_end <= '2026-Q1'
),
c AS (
    SELECT industry_name,
           coalesce(max(period) FILTER (WHERE substr(period, 6) = 'Q1' AND period <= '2026-Q1'),
                    min(period) FILTER (WHERE substr(period, 6) = 'Q1'), '2026-Q1') AS cutoff
    FROM h GROUP BY industry_name
)
SELECT h.industry_name, h.period, h.value, c.cutoff
FROM h JOIN c ON c.industry_name IS NOT DISTINCT FROM h.industry_name
WHERE h.period <= c.cutoff AND h.value IS NOT NULL
