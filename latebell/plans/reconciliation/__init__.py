"""Report file reconciliation."""
