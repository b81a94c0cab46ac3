"""Structured Streaming jobs: ingest of the message log and continuously updated views."""
