"""Structured Streaming jobs. Each stores a checkpoint under its output path and resumes from it on restart."""
