"""Structured Streaming jobs: the raw catalog, the change feed and landing export files as
streams, with durable progress in a checkpoint folder so a stop and restart neither skips
nor repeats input."""
