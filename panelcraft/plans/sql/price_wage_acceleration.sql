-- with: comparison_view
-- Quarters of 2022 with both price and hourly-wage growth above 2%.
SELECT bea_line_id, industry_name, period, price_growth, avg_hourly_earnings_growth,
       quantity_growth, employment_thousands_growth
FROM comparison_view
WHERE period BETWEEN '2022-Q1' AND '2022-Q4' AND price_growth > 0.02 AND avg_hourly_earnings_growth > 0.02
ORDER BY price_growth + avg_hourly_earnings_growth DESC, bea_line_id, period
