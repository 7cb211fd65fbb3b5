-- with: compare_endpoint
-- Registry industries complete in price and hourly-wage growth, by price growth ascending.
SELECT CAST(row_number() OVER (ORDER BY price_growth, line_id) AS INTEGER) AS position,
       line_id, industry_name, price_growth AS value_1, avg_hourly_earnings_growth AS value_2
FROM compare_endpoint
WHERE industry_name IN (SELECT industry_name FROM industry_lines)
  AND price_growth IS NOT NULL AND avg_hourly_earnings_growth IS NOT NULL
