-- with: expand_series_ids, merge_series_history
-- Expected employment series with no stored or landed point.
WITH expected AS (
    SELECT DISTINCT series_id FROM expand_series_ids WHERE metric = 'employment_thousands'
),
found AS (SELECT DISTINCT series_id FROM merge_series_history)
SELECT count(*) AS expected,
       count(*) FILTER (WHERE series_id IN (SELECT series_id FROM found)) AS found,
       count(*) FILTER (WHERE series_id NOT IN (SELECT series_id FROM found)) AS missing,
       coalesce(list_sort(list(series_id) FILTER (WHERE series_id NOT IN (SELECT series_id FROM found))),
                CAST([] AS VARCHAR[])) AS missing_ids
FROM expected
