"""Cleaning, validation, smoothing and aggregation of recorded ride samples."""
