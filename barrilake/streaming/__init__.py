"""Structured Streaming jobs that incrementally update datasets as new files arrive."""
