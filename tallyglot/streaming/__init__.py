"""Structured Streaming jobs that incrementally update counts and reports as text arrives."""
