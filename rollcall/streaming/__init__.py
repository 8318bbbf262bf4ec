"""Structured Streaming jobs that keep attendance results current."""
