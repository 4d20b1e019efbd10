"""Structured Streaming jobs over scoring requests and the raw feed."""
