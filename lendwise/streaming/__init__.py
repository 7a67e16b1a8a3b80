"""Structured Streaming jobs over the landing order feed."""
