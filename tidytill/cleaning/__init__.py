"""Transformations that turn raw customer and order exports into clean tables."""
