"""Models trained on sales data, each evaluated on held-out data."""
