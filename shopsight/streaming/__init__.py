"""Structured Streaming jobs over the order stream."""
