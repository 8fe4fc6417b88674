"""Planned routes: geometry, prediction requests and duration predictions."""
