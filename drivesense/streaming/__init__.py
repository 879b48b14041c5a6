"""Structured Streaming jobs: incremental scoring, file ingestion, plate capture."""
