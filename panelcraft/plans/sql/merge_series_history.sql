-- with: load_series_responses
-- Stored raw series upserted with the landed points: latest fetch wins, then non-NULL, then larger value.
WITH candidates AS (
    SELECT series_id, year, period, period_month, value, fetched_at FROM series_history
    WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])')
    UNION ALL
    SELECT series_id, year, period, period_month, value, fetched_at FROM load_series_responses
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, period_month
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM candidates
)
SELECT series_id, year, period, period_month, value, fetched_at FROM ranked WHERE rn = 1
