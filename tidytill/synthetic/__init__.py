"""Synthetic, deliberately dirty data of any size, for testing the cleaning rules."""
