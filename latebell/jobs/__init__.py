"""Batch jobs. Each takes an input DataFrame, writes to the given directories and returns its typed result."""
