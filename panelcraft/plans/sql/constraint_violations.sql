-- Violations of the store's declared constraints, one row per rule.
SELECT 'industry_lines' AS "table", 'unique' AS rule, 'line_id' AS columns,
       count(*) - count(DISTINCT line_id) AS violations FROM industry_lines
UNION ALL SELECT 'industry_lines', 'not_null', 'industry_name', count(*) FILTER (WHERE industry_name IS NULL) FROM industry_lines
UNION ALL SELECT 'industry_lines', 'not_null', 'indent_level', count(*) FILTER (WHERE indent_level IS NULL) FROM industry_lines
UNION ALL SELECT 'industry_lines', 'not_null', 'is_private', count(*) FILTER (WHERE is_private IS NULL) FROM industry_lines
UNION ALL SELECT 'industry_lines', 'allowed', 'plot_level',
       count(*) FILTER (WHERE plot_level IS NOT NULL AND plot_level NOT IN ('exclude', 'aggregate', 'sector', 'subsector', 'other'))
       FROM industry_lines
UNION ALL SELECT 'line_codes', 'unique', 'bea_line_id,ces_industry_code',
       count(*) - count(DISTINCT (bea_line_id, ces_industry_code)) FROM line_codes
UNION ALL SELECT 'line_codes', 'allowed', 'aggregation',
       count(*) FILTER (WHERE aggregation IS NULL OR aggregation NOT IN ('direct', 'multi')) FROM line_codes
UNION ALL SELECT 'line_codes', 'pattern', 'ces_industry_code',
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(ces_industry_code, '[0-9]{8}'), false)) FROM line_codes
UNION ALL SELECT 'index_history', 'unique', 'line_id,period,metric',
       count(*) - count(DISTINCT (line_id, period, metric)) FROM index_history
UNION ALL SELECT 'index_history', 'not_null', 'value', count(*) FILTER (WHERE value IS NULL) FROM index_history
UNION ALL SELECT 'index_history', 'allowed', 'metric',
       count(*) FILTER (WHERE metric IS NULL OR metric NOT IN ('quantity_index', 'price_index')) FROM index_history
UNION ALL SELECT 'series_history', 'unique', 'series_id,period_month',
       count(*) - count(DISTINCT (series_id, period_month)) FROM series_history
UNION ALL SELECT 'series_history', 'not_null', 'value', count(*) FILTER (WHERE value IS NULL) FROM series_history
UNION ALL SELECT 'series_history', 'allowed', 'period',
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(period, 'M(0[1-9]|1[0-2])'), false)) FROM series_history
