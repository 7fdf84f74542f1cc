"""Continuous migration with Structured Streaming."""
