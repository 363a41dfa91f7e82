"""Reusable DataFrame transformations. Writing outputs is left to `latebell.jobs` and `latebell.streaming`."""
