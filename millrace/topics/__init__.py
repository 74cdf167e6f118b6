"""Maintenance and monitoring of message log topics."""
