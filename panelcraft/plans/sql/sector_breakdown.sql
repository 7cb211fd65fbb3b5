-- with: endpoint_growth
-- Each line's growth against that of the nearest earlier line with a smaller indent.
WITH parents AS (
    SELECT c.line_id, c.industry_name, max(p.line_id) AS parent_line_id
    FROM industry_lines c JOIN industry_lines p ON p.line_id < c.line_id AND p.indent_level < c.indent_level
    GROUP BY c.line_id, c.industry_name
)
SELECT g.line_id, c.industry_name, c.parent_line_id, p.industry_name AS parent_name, g.price_growth, g.quantity_growth,
       g.price_growth - pg.price_growth AS price_gap, g.quantity_growth - pg.quantity_growth AS quantity_gap,
       CASE WHEN g.price_growth IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY c.parent_line_id ORDER BY g.price_growth DESC NULLS LAST, g.line_id) AS INTEGER) END AS price_rank
FROM endpoint_growth g
JOIN parents c ON c.line_id = g.line_id
JOIN industry_lines p ON p.line_id = c.parent_line_id
LEFT JOIN endpoint_growth pg ON pg.line_id = c.parent_line_id
