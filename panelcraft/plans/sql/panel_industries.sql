-- with: growth_view
-- Per line of the output panel: its values at its earliest quarter and its row count.
SELECT line_id, arg_min(industry_name, period) AS industry_name, arg_min(indent_level, period) AS indent_level,
       arg_min(is_private, period) AS is_private, min(period) AS first_period, count(*) AS n_periods
FROM growth_view GROUP BY line_id
