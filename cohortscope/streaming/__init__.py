"""Structured Streaming jobs over the declaration stream."""
