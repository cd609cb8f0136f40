"""Structured Streaming jobs over the change feed of order lines."""
