"""Daily loads, data quality checks and snapshots for the orders mart."""

CANCELLED = "CANCELLED"
