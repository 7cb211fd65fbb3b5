-- with: horizon_panel
-- One point per line: mean quarterly price and quantity growth over the profile panel.
SELECT line_id, max(industry_name) AS industry_name, 'quarterly' AS horizon,
       avg(price_growth) AS avg_price_growth, avg(quantity_growth) AS avg_quantity_growth
FROM horizon_panel WHERE horizon = 'quarterly'
GROUP BY line_id
