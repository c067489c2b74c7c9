"""Structured Streaming jobs over the landing folder of staged series files."""
