"""Text corpus preparation for language-model training. Nothing else in tickloom depends on it."""
