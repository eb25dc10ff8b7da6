"""Data sources and sinks: captures, topics, Parquet directories and databases."""
