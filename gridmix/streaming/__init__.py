"""Structured Streaming jobs that incrementally update stored tables with each micro-batch."""
