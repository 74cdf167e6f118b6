"""Batch jobs on the raw event topic. Parsing and windowing logic is shared with `millrace.streaming`."""
