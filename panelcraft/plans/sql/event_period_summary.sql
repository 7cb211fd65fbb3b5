-- with: profile_panel
-- Mean growth of each profile line within each event window.
SELECT p.line_id, e.event, max(p.industry_name) AS industry_name, count(*) AS n_periods,
       avg(p.quantity_growth) AS avg_quantity_growth, avg(p.price_growth) AS avg_price_growth
FROM profile_panel p JOIN event_periods e
  ON e.start_period <= p.period AND (e.end_period IS NULL OR p.period <= e.end_period)
GROUP BY p.line_id, e.event
