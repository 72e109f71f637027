"""Structured Streaming jobs: continuous ingest, quota state, de-duplication, live counters."""
