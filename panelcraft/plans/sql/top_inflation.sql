-- with: growth_view
-- Five private industries with the highest mean price growth over 2019-Q1..2026-Q1,
-- lines 1, 2 and 59 excluded.
WITH g AS (
    SELECT industry_name, avg(price_growth) AS avg_price_growth
    FROM growth_view
    WHERE is_private AND line_id NOT IN (1, 2, 59) AND period BETWEEN '2019-Q1' AND '2026-Q1'
    GROUP BY industry_name HAVING count(price_growth) > 0
)
SELECT CAST(row_number() OVER (ORDER BY avg_price_growth DESC, industry_name) AS INTEGER) AS rank,
       industry_name, avg_price_growth
FROM g ORDER BY rank LIMIT 5
