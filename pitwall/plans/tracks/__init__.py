"""Per-track records and statistics across all races.

Races are heavily skewed toward a few tracks, so rows are always aggregated before a window is partitioned by track.
"""
