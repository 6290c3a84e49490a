"""Structured Streaming jobs for files and change batches that keep arriving."""
