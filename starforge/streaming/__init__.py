"""Structured Streaming jobs that incrementally update the warehouse as records arrive."""
