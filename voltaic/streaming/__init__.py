"""Structured Streaming jobs over feed documents as they land."""
