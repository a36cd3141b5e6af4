"""Structured Streaming jobs: ingest, live monitor, live verdicts."""
