-- with: growth_view
-- Fifteen private industries with the highest mean quarterly price growth in 2022.
WITH g AS (
    SELECT industry_name, avg(price_growth) AS avg_price_growth, avg(quantity_growth) AS avg_quantity_growth,
           avg(qp_ratio) AS avg_qp_ratio
    FROM growth_view
    WHERE is_private AND period BETWEEN '2022-Q1' AND '2022-Q4' AND price_growth IS NOT NULL
    GROUP BY industry_name
)
SELECT CAST(row_number() OVER (ORDER BY avg_price_growth DESC, industry_name) AS INTEGER) AS rank,
       industry_name, avg_price_growth, avg_quantity_growth, avg_qp_ratio
FROM g ORDER BY rank LIMIT 15
