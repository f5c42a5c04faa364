"""Fuzzy matching and entity resolution for misspelled products and customers with multiple ids."""
