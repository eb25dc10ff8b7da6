"""Predefined queries over a dataset directory, each a function of `(spark, data_dir)`.

A query passes the dataset's tables to a job or an analysis and returns the result. Jobs that
write get a new store in the shared scratch directory, so the dataset is never modified.
The `.sql` files next to each `queries.py` contain the equivalent DuckDB queries; the tests
compare their results.
"""
