"""Structured Streaming jobs: incremental counts, distances, deduplication and feed ingest."""
