"""Per-asset price series: chart data, technical indicators and risk metrics."""
