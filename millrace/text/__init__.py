"""Keyword extraction, term weighting and compression metrics for text documents."""
