-- with: endpoint_growth
-- Five largest and five smallest stable start-to-end quantity/price ratios.
WITH r AS (
    SELECT line_id, industry_name, qp_ratio FROM endpoint_growth
    WHERE abs(price_growth) >= 0.005 AND isfinite(qp_ratio)
),
ranked AS (
    SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY qp_ratio DESC, line_id) AS INTEGER) AS rank, * FROM r
    UNION ALL
    SELECT 'bottom', CAST(row_number() OVER (ORDER BY qp_ratio, line_id) AS INTEGER), * FROM r
)
SELECT side, rank, line_id, industry_name, qp_ratio FROM ranked WHERE rank <= 5
