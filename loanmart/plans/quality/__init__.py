"""Read-only data quality checks on landed data and warehouse tables."""
