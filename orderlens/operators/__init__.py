"""DataFrame -> DataFrame operators of the anomaly jobs."""
