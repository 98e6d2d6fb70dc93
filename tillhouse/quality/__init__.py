"""Data quality checks on warehouse tables, feed profiling, and reconciliation between them."""
