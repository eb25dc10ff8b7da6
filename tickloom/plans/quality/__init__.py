"""Data quality checks for feed responses, topics and the archive."""
