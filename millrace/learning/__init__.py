"""Classifier training, model evaluation and clustering."""
