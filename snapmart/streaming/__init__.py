"""Incremental jobs over landing folders with Structured Streaming."""
