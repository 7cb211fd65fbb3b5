-- with: growth_view
-- Quantity/price ratios clamped to [-5, 5] for display.
SELECT line_id, period, qp_ratio AS value, greatest(-5.0, least(5.0, qp_ratio)) AS clipped,
       abs(qp_ratio) > 5.0 AS is_clipped
FROM growth_view WHERE isfinite(qp_ratio)
