"""Streaming queries that run until all available input in a data directory is processed."""
