"""URL filtering with rules and character language models, using only Spark SQL functions."""
