"""Structured Streaming jobs that incrementally update tables as files, calls and labels arrive."""
