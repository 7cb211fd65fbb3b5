-- The registry in the stored dimension's declared shape; source is absent and reads as NULL.
SELECT CAST(NULL AS VARCHAR) AS source, CAST(line_id AS BIGINT) AS line_id, industry_name,
       CAST(indent_level AS INTEGER) AS indent_level, CAST(is_private AS BOOLEAN) AS is_private, plot_level
FROM industry_lines
