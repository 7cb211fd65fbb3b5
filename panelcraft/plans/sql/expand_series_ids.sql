-- Three labor series ids per distinct crosswalk line and normalised code.
WITH codes AS (
    SELECT DISTINCT bea_line_id,
           CASE WHEN length(c) < 8 THEN lpad(c, 8, '0') ELSE c END AS ces_industry_code
    FROM (SELECT bea_line_id, replace(trim(ces_industry_code, E' \t\n\r'), '*', '') AS c FROM line_codes)
)
SELECT bea_line_id, ces_industry_code, 'CES' || ces_industry_code || s.suffix AS series_id, s.metric
FROM codes CROSS JOIN (VALUES ('01', 'employment_thousands'), ('03', 'avg_hourly_earnings'),
                              ('11', 'avg_weekly_earnings')) AS s(suffix, metric)
