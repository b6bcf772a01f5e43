"""Structured Streaming jobs over the click topic: decoding, live counts and recommendations."""
