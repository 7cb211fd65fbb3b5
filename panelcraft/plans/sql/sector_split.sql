-- with: profile_panel
-- Profile rows tagged sector (names of indent-4 registry lines) or subsector (indent 8..12).
WITH sectors AS (SELECT DISTINCT lower(industry_name) AS k FROM industry_lines WHERE indent_level = 4),
tagged AS (
    SELECT p.*, CASE WHEN lower(p.industry_name) IN (SELECT k FROM sectors) THEN 'sector'
                     WHEN p.indent_level BETWEEN 8 AND 12 THEN 'subsector' END AS tier
    FROM profile_panel p
)
SELECT line_id, industry_name, indent_level, period, quantity_growth, price_growth, qp_ratio, tier
FROM tagged WHERE tier IS NOT NULL
