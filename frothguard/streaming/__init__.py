"""Structured Streaming jobs over raw readings as they land."""
