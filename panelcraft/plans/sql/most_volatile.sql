-- with: growth_view
-- Five lines with the largest absolute quarterly quantity/price ratio.
WITH g AS (
    SELECT line_id, max(industry_name) AS industry_name, max(abs(qp_ratio)) AS max_abs_ratio
    FROM growth_view WHERE isfinite(qp_ratio) GROUP BY line_id
)
SELECT CAST(row_number() OVER (ORDER BY max_abs_ratio DESC, line_id) AS INTEGER) AS rank,
       line_id, industry_name, max_abs_ratio
FROM g ORDER BY rank LIMIT 5
