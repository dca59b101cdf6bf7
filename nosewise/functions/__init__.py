"""Column expressions and the small per-row HTML helper used inside Spark tasks."""
