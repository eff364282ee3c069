"""Structured Streaming queries: topic to stores, and CSV landing folder to topic."""
