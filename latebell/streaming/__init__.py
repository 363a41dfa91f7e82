"""Structured Streaming jobs. Each checkpoints alongside its output and resumes without data loss or duplicates."""
