-- with: growth_view
-- Each line-quarter with every event window containing it (NULL event when none).
SELECT v.line_id, v.period, e.event, v.quantity_growth, v.price_growth
FROM growth_view v LEFT JOIN event_periods e
  ON e.start_period <= v.period AND (e.end_period IS NULL OR v.period <= e.end_period)
