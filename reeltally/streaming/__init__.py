"""Structured Streaming jobs over the live topic of rating messages."""
