"""panelcraft: Spark jobs for quarterly output and monthly labor panels of industries.

The package separates price change from real output change per industry, pairs it
with employment and earnings through a line-to-code crosswalk, and offers
comparisons, rankings, outlier flags, segmentation, forecasts, audits and
snapshot exports. Every function takes and returns Spark DataFrames; the work
scales with the number of series.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
