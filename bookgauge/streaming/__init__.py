"""Structured Streaming jobs that incrementally update tables from files, updates and postings."""
