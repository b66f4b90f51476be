"""Flattened tables and data quality checks derived from JSON result documents."""
