"""Throughput logs and metric time series."""
