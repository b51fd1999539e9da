"""Structured Streaming jobs: incremental ingest, streaming quarantine and live daily metrics."""
