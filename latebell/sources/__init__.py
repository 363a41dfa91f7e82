"""Readers and writers for tables, raw text files, settings, report folders and keyed tables."""
