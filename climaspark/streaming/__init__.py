"""Structured Streaming jobs: typed ingest, late-line ingest and continuously updated
daily and regional aggregates, each resumable from its checkpoint."""
