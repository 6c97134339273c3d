"""Multi-step jobs: batch refresh, late-data analysis and training runs."""
