"""Models fitted to the archive: factors, forecasts, clusters, regimes and anomaly scores."""
