"""Ride duration models: data preparation, training and scoring."""
