"""Structured Streaming jobs that update results incrementally as history rows arrive."""
