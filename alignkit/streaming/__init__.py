"""Structured Streaming jobs over raw values arriving as files."""
