"""Checkpointed Structured Streaming ingest and the state it keeps current."""
