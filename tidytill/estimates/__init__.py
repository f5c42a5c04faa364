"""Approximate aggregations using mergeable, bounded-memory sketches."""
