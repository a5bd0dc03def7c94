"""Structured Streaming versions of the batch loads, with exactly-once semantics across restarts."""
