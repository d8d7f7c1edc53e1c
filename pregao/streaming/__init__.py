"""Checkpointed Structured Streaming ingest of landed quote payloads."""
