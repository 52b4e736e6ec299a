"""Structured Streaming jobs over landed reports."""
