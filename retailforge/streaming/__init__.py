"""Structured Streaming jobs over arriving raw sales."""
