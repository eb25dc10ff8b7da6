"""Cross-asset market analytics."""
