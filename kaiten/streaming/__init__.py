"""Structured Streaming jobs that keep reports current as export rows arrive."""
