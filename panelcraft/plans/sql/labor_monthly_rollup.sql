-- with: merge_series_history, expand_series_ids
-- Components rolled up per line, month and metric: employment summed, earnings employment-weighted.
WITH comp AS (
    SELECT e.bea_line_id AS line_id, e.ces_industry_code AS code, m.period_month, e.metric, m.value
    FROM merge_series_history m JOIN expand_series_ids e ON e.series_id = m.series_id
    WHERE m.value IS NOT NULL
),
emp AS (SELECT line_id, code, period_month, value AS w FROM comp WHERE metric = 'employment_thousands'),
emp_sets AS (
    SELECT line_id, period_month, list_sort(list(code)) AS codes FROM emp GROUP BY line_id, period_month
),
earn AS (
    SELECT c.line_id, c.period_month, c.metric,
           count(*) AS n,
           list_sort(list(c.code)) AS codes,
           avg(c.value) AS plain,
           sum(c.value * e.w) AS wsum,
           sum(e.w) AS wtot
    FROM comp c LEFT JOIN emp e ON e.line_id = c.line_id AND e.code = c.code AND e.period_month = c.period_month
    WHERE c.metric <> 'employment_thousands'
    GROUP BY c.line_id, c.period_month, c.metric
)
SELECT line_id, period_month, 'employment_thousands' AS metric, sum(w) AS value, CAST(count(*) AS INTEGER) AS n_components
FROM emp GROUP BY line_id, period_month
UNION ALL
SELECT a.line_id, a.period_month, a.metric,
       CASE WHEN a.n >= 2 AND s.codes IS NOT NULL AND a.codes = s.codes AND a.wtot > 0
            THEN a.wsum / a.wtot ELSE a.plain END,
       CAST(a.n AS INTEGER)
FROM earn a LEFT JOIN emp_sets s ON s.line_id = a.line_id AND s.period_month = a.period_month
