"""Structured Streaming jobs that pick up newly arrived batch folders."""
