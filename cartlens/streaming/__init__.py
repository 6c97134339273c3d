"""Incremental jobs on Structured Streaming: file ingest, cleaning and session refresh."""
