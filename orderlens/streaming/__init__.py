"""Structured Streaming jobs over order lines that arrive over time."""
