"""Archive maintenance queries."""
