"""Structured Streaming jobs: incremental API ingest and live memory updates."""
