"""Ride telemetry analytics on Spark: from raw recordings to route times and power predictions."""

__version__ = "0.1.0"
