"""Ingest the service's feeds, downloads and cached data into the tables used for training."""
