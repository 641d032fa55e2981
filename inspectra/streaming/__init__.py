"""Structured Streaming jobs over the paged feed."""
