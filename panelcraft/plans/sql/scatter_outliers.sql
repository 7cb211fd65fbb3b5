-- with: endpoint_growth
-- The three lines farthest from the median point of the start-to-end growth scatter.
WITH kept AS (
    SELECT line_id, industry_name, quantity_growth AS x, price_growth AS y FROM endpoint_growth
    WHERE isfinite(quantity_growth) AND isfinite(price_growth)
),
st AS (
    SELECT median(x) AS mx, median(y) AS my,
           CASE WHEN stddev_samp(x) IS NULL OR stddev_samp(x) = 0 THEN 1 ELSE stddev_samp(x) END AS sx,
           CASE WHEN stddev_samp(y) IS NULL OR stddev_samp(y) = 0 THEN 1 ELSE stddev_samp(y) END AS sy
    FROM kept
),
d AS (
    SELECT k.*, sqrt(pow((k.x - st.mx) / st.sx, 2) + pow((k.y - st.my) / st.sy, 2)) AS distance
    FROM kept k CROSS JOIN st
)
SELECT CAST(row_number() OVER (ORDER BY distance DESC, line_id) AS INTEGER) AS rank,
       line_id, industry_name, x AS quantity_growth, y AS price_growth, distance
FROM d ORDER BY rank LIMIT 3
