"""Turn a shop's messy customer, order and product data into clean tables and sales analytics."""

__version__ = "0.1.0"
