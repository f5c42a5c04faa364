"""Sales reports built from cleaned orders, cleaned customers and the product catalog."""
