"""Least-squares curve fitting for datasets of any size."""
