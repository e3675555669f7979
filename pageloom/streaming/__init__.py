"""Structured Streaming jobs over the call logs as they land."""
