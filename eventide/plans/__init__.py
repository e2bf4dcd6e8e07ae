"""Plan helpers: ordered running aggregates, bucketing, size-checked joins."""
