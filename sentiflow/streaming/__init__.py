"""Structured Streaming: topic ingestion, live scoring and the live dashboard totals."""
