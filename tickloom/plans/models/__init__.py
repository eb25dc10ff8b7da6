"""Models fitted to archived ticks."""
