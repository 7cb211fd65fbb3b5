-- with: growth_view
-- Per line, the two quarters with the largest absolute price growth.
WITH r AS (
    SELECT line_id, period, price_growth AS value,
           row_number() OVER (PARTITION BY line_id ORDER BY abs(price_growth) DESC, period) AS peak_rank
    FROM growth_view WHERE isfinite(price_growth)
)
SELECT line_id, CAST(peak_rank AS INTEGER) AS peak_rank, period, value FROM r WHERE peak_rank <= 2
