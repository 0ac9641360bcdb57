"""Structured Streaming jobs over the replay event stream."""
