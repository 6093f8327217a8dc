"""Pre-load and post-load data quality checks, and label repairs."""
