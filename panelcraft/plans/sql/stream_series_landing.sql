-- with: merge_series_history
-- The series cache after every landed response has streamed in equals the batch merge.
SELECT * FROM merge_series_history
