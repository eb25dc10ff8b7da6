"""Queries that return the output of the streaming jobs after they consume the topics."""
