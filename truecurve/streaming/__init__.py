"""Structured Streaming jobs that keep tables current as documents arrive."""
