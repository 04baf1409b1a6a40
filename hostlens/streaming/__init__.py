"""Structured Streaming jobs: the message consumer and the sample collector."""
