"""Structured Streaming jobs for incoming log lines, ratings and prediction requests."""
