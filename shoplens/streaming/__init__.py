"""Structured Streaming jobs over the arriving order-line feed."""
