-- with: yearly_growth
-- Five largest and five smallest stable Q1-to-Q1 ratios in the panel's latest year.
WITH r AS (
    SELECT line_id, industry_name, year, qp_ratio FROM yearly_growth
    WHERE year = (SELECT max(year) FROM yearly_growth) AND abs(price_growth) >= 0.005 AND isfinite(qp_ratio)
),
ranked AS (
    SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY qp_ratio DESC, line_id) AS INTEGER) AS rank, * FROM r
    UNION ALL
    SELECT 'bottom', CAST(row_number() OVER (ORDER BY qp_ratio, line_id) AS INTEGER), * FROM r
)
SELECT side, rank, line_id, industry_name, year, qp_ratio FROM ranked WHERE rank <= 5
