"""Structured Streaming jobs over the result topic and the landing folders."""
