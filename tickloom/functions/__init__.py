"""Column expressions: time bucketing, numeric validation, strict JSON and shared aggregates."""
