-- Per registry line, the number of distinct normalised labor codes mapped to it.
WITH codes AS (
    SELECT bea_line_id,
           CASE WHEN length(c) < 8 THEN lpad(c, 8, '0') ELSE c END AS code
    FROM (SELECT bea_line_id, replace(trim(ces_industry_code, E' \t\n\r'), '*', '') AS c FROM line_codes)
)
SELECT l.line_id AS bea_line_id, l.industry_name AS bea_industry_name,
       count(DISTINCT c.code) AS ces_code_count,
       CAST(CASE WHEN count(DISTINCT c.code) > 0 THEN 1 ELSE 0 END AS INTEGER) AS has_crosswalk
FROM industry_lines l LEFT JOIN codes c ON c.bea_line_id = l.line_id
GROUP BY l.line_id, l.industry_name
