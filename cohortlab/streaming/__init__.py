"""Structured Streaming jobs that incrementally update tables as forms, files and scores arrive."""
