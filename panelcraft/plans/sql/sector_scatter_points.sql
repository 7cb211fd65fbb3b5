-- with: sector_split
-- Sector-tier mean growth points, distance from the median point, three farthest flagged.
WITH pts AS (
    SELECT line_id, max(industry_name) AS industry_name,
           avg(quantity_growth) AS x, avg(price_growth) AS y
    FROM sector_split WHERE tier = 'sector' GROUP BY line_id
),
kept AS (SELECT * FROM pts WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)),
st AS (
    SELECT median(x) AS mx, median(y) AS my,
           CASE WHEN stddev_samp(x) IS NULL OR stddev_samp(x) = 0 THEN 1 ELSE stddev_samp(x) END AS sx,
           CASE WHEN stddev_samp(y) IS NULL OR stddev_samp(y) = 0 THEN 1 ELSE stddev_samp(y) END AS sy
    FROM kept
),
d AS (
    SELECT k.line_id, k.industry_name, k.x, k.y,
           sqrt(pow((k.x - st.mx) / st.sx, 2) + pow((k.y - st.my) / st.sy, 2)) AS distance
    FROM kept k CROSS JOIN st
)
SELECT line_id, industry_name, x AS avg_quantity_growth, y AS avg_price_growth, distance,
       row_number() OVER (ORDER BY distance DESC, line_id) <= 3 AS is_outlier
FROM d
