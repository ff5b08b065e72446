"""Structured Streaming consumers with exactly-once output semantics."""
