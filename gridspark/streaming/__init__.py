"""Structured Streaming jobs over raw price, load and generation feeds."""
