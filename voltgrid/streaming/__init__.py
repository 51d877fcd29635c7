"""Streaming and incremental forms of the daily jobs."""
