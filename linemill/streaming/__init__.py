"""Structured Streaming and incremental versions of the counting jobs."""
