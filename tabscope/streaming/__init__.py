"""Incremental (Structured Streaming) versions of the quality jobs."""
