"""Structured Streaming jobs over landed files and order rows."""
