"""Structured Streaming loads of newly landed files."""
