"""Readers and writers at the edges: Parquet tables, file streams and the message log."""
