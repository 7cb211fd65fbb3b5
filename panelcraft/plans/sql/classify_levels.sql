-- Plot level of each registry line from its name and indent.
SELECT line_id, industry_name, indent_level,
       CASE WHEN lower(industry_name) LIKE '%government%' OR lower(industry_name) LIKE '%gross domestic product%'
                 THEN 'exclude'
            WHEN indent_level <= 4 AND trim(industry_name) IN ('Private industries', 'Manufacturing') THEN 'aggregate'
            WHEN indent_level BETWEEN 4 AND 6 THEN 'sector'
            WHEN indent_level BETWEEN 8 AND 12 THEN 'subsector'
            ELSE 'other' END AS plot_level
FROM industry_lines
