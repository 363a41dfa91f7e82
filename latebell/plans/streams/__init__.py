"""Streaming jobs that run over stored tables."""
