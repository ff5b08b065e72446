"""Batch jobs that persist their state and are safe to interrupt and rerun."""
