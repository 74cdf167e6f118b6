"""Schema registry, schema evolution and message validation for topics."""
