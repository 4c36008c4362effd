"""Structured Streaming jobs that incrementally update the lake and its alerts as files arrive."""
