"""Traffic crash reporting and routing between crash sites."""
