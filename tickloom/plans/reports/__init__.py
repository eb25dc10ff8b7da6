"""Summary reports over the archive."""
