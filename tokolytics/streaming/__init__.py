"""Structured Streaming jobs that keep tables current as export rows arrive."""
