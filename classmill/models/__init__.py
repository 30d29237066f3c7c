"""Classifier training, inference and persistence."""
