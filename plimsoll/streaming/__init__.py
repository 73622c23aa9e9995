"""Structured Streaming jobs that maintain prediction and monitoring tables."""
