"""Structured Streaming jobs that score and monitor credit requests as their files arrive."""
