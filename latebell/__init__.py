"""School-bus incident analytics on PySpark: cleaning, windowed reports, reconciliation and throughput monitoring."""

__version__ = "0.1.0"
