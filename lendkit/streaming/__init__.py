"""Streaming jobs that incrementally update tables from incoming CSV files and feed rows."""
