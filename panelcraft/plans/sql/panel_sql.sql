-- with: growth_view, monthly_view, crosswalk_coverage, comparison_view
-- What data each industry has.
SELECT bea_line_id, bea_industry_name, ces_code_count,
       (SELECT count(*) FROM growth_view g WHERE g.line_id = c.bea_line_id) AS growth_quarters,
       (SELECT count(*) FROM monthly_view m WHERE m.line_id = c.bea_line_id) AS labor_months,
       (SELECT count(*) FROM comparison_view b WHERE b.bea_line_id = c.bea_line_id) AS compared_quarters
FROM crosswalk_coverage c
