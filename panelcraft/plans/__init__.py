"""End-to-end jobs: shared panel plans, one job per report, and the whole refresh."""
