"""Structured Streaming jobs that code rows as their files arrive."""
