-- with: load_index_responses
-- Stored level history upserted with the landed levels: latest time wins, ties to the larger value.
WITH candidates AS (
    SELECT line_id, period, metric, value, loaded_at AS t FROM index_history
    UNION ALL
    SELECT line_id, period, metric, value, fetched_at AS t FROM load_index_responses
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_id, period, metric ORDER BY t DESC, value DESC) AS rn
    FROM candidates
)
SELECT line_id, period, metric, value, t AS updated_at FROM ranked WHERE rn = 1
