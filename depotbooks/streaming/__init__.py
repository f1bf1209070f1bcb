"""Structured Streaming jobs that incrementally update published tables as files, lines and price edits arrive."""
