"""Structured Streaming jobs and idempotent table writers."""
