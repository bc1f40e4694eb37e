"""Reproducible splits, category encoders and model metrics."""
