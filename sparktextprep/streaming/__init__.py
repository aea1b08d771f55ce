"""Corpus preparation on Structured Streaming."""
