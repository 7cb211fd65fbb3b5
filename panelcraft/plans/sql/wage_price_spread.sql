-- with: compare_endpoint
-- Start-to-end wage growth minus price growth, ascending.
SELECT line_id, industry_name, price_growth, avg_hourly_earnings_growth,
       avg_hourly_earnings_growth - price_growth AS spread
FROM compare_endpoint WHERE avg_hourly_earnings_growth - price_growth IS NOT NULL
ORDER BY spread, line_id
