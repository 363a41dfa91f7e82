"""Exporting, decoding and profiling the delay and reason feeds."""
