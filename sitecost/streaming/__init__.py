"""Incremental ledger aggregates on Structured Streaming."""
