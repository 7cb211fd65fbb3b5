-- with: merge_index_history
-- The level store after every landed response has streamed in equals the batch merge.
SELECT * FROM merge_index_history
