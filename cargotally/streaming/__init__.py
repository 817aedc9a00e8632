"""Structured Streaming jobs: landing monitor and incremental ingest of landed files."""
