"""Structured Streaming jobs that keep stored results up to date and resume after a restart."""
