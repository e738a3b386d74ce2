"""Streaming jobs that incrementally update a result table as new rows arrive."""
