"""Structured Streaming jobs that keep published tables current as rows arrive."""
