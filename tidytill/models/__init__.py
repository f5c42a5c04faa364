"""Models trained on order history. Each is evaluated against a baseline on later, held-out data."""
