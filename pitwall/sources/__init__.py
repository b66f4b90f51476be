"""Readers for tables and exported files, and writers for CSV and incrementally maintained tables."""
