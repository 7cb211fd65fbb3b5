-- with: merge_index_history, build_labor_panel
-- Since when output, employment and wages of a line are known in every quarter up to 2026-Q1.
WITH present AS (
    SELECT line_id, 'output' AS kind, period FROM merge_index_history
    WHERE metric IN ('quantity_index', 'price_index') GROUP BY line_id, period HAVING count(DISTINCT metric) = 2
    UNION ALL SELECT line_id, 'employment', period FROM build_labor_panel WHERE employment_thousands IS NOT NULL
    UNION ALL SELECT line_id, 'wage', period FROM build_labor_panel WHERE avg_hourly_earnings IS NOT NULL
),
numbered AS (
    SELECT line_id, kind, period, CAST(substr(period, 1, 4) AS INTEGER) * 4 + CAST(substr(period, 7, 1) AS INTEGER) AS q
    FROM present WHERE period <= '2026-Q1'
),
-- the last quarter before which one is missing, or the first known one
opens AS (
    SELECT n.line_id, n.kind, max(n.q) AS q, max(n.period) AS period FROM numbered n
    WHERE NOT EXISTS (SELECT 1 FROM numbered b WHERE b.line_id = n.line_id AND b.kind = n.kind AND b.q = n.q - 1)
    GROUP BY n.line_id, n.kind
),
found AS (
    SELECT n.line_id, n.kind, CASE WHEN max(n.q) = 2026 * 4 + 1 THEN max(o.period) END AS start,
           CAST(2026 * 4 + 1 - min(n.q) + 1 - count(*) AS INTEGER) AS gaps
    FROM numbered n JOIN opens o ON o.line_id = n.line_id AND o.kind = n.kind GROUP BY n.line_id, n.kind
)
SELECT l.line_id, l.industry_name, o.start AS output_start, e.start AS employment_start, w.start AS wage_start,
       CASE WHEN o.start IS NOT NULL AND e.start IS NOT NULL AND w.start IS NOT NULL THEN greatest(o.start, e.start, w.start) END AS common_start,
       o.gaps AS output_gaps, e.gaps AS employment_gaps, w.gaps AS wage_gaps
FROM industry_lines l
LEFT JOIN found o ON o.line_id = l.line_id AND o.kind = 'output'
LEFT JOIN found e ON e.line_id = l.line_id AND e.kind = 'employment'
LEFT JOIN found w ON w.line_id = l.line_id AND w.kind = 'wage'
