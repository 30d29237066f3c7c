"""Experiment tracking: the run log, run history and model registry."""
