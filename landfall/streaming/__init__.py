"""Structured Streaming utilities for message decoding, exactly-once queries and stateful processing."""
