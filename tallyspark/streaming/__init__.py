"""Structured Streaming jobs: running counts, event-time windows, archives and broker feeds."""
