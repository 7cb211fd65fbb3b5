-- with: training_window
-- Yearly first quarters after each series' cutoff through 2027-Q1.
WITH ends AS (SELECT DISTINCT industry_name, CAST(substr(cutoff, 1, 4) AS INTEGER) AS y FROM training_window)
SELECT industry_name, CAST(y2 - y AS INTEGER) AS step, CAST(y2 AS VARCHAR) || '-Q1' AS period
FROM ends, range(y + 1, 2028) AS r(y2)
