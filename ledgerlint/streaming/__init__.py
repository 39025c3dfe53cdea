"""Structured Streaming jobs over raw batch files and landing files."""
