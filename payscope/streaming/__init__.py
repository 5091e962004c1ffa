"""Structured Streaming jobs: delivery ingestion, fact refresh, log monitors and audit."""
