-- with: expand_series_ids
-- Per expected series, whether the stored cache spans 2014 to 2026.
WITH ids AS (SELECT DISTINCT series_id FROM expand_series_ids),
span AS (SELECT series_id, min(year) AS min_year, max(year) AS max_year FROM series_history GROUP BY series_id)
SELECT i.series_id, s.min_year, s.max_year,
       coalesce(s.min_year <= 2014 AND s.max_year >= 2026, false) AS covered
FROM ids i LEFT JOIN span s ON s.series_id = i.series_id
