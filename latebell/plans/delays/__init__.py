"""Delay statistics by borough."""
