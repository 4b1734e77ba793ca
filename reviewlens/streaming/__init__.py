"""Structured Streaming jobs over review deliveries and the inference log."""
