-- with: merge_index_history, build_labor_panel
-- Output per worker, real pay and labor cost of each line, relative to 2019-Q1.
WITH output AS (
    SELECT line_id, period, max(value) FILTER (WHERE metric = 'quantity_index') AS q, max(value) FILTER (WHERE metric = 'price_index') AS p
    FROM merge_index_history WHERE metric IN ('quantity_index', 'price_index') GROUP BY line_id, period
),
levels AS (
    SELECT o.line_id, o.period, o.q, o.p, l.employment_thousands AS e, l.avg_hourly_earnings AS h, l.avg_weekly_earnings AS w
    FROM output o JOIN build_labor_panel l ON l.line_id = o.line_id AND l.period = o.period
),
relative AS (
    SELECT t.line_id, t.period, t.q / nullif(b.q, 0) AS q, t.p / nullif(b.p, 0) AS p, t.e / nullif(b.e, 0) AS e,
           t.h / nullif(b.h, 0) AS h, t.w / nullif(b.w, 0) AS w
    FROM levels t LEFT JOIN levels b ON b.line_id = t.line_id AND b.period = '2019-Q1'
)
SELECT r.line_id, r.period, i.industry_name, 100 * r.q / nullif(r.e, 0) AS output_per_worker, 100 * r.h / nullif(r.p, 0) AS real_hourly_pay,
       100 * r.e * r.w / nullif(r.q, 0) AS unit_labor_cost, 100 * r.p * r.q / nullif(r.e * r.w, 0) AS price_to_labor_cost
FROM relative r LEFT JOIN industry_lines i ON i.line_id = r.line_id
