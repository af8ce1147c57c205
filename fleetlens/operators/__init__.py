"""Reusable DataFrame operators: bucketed prefix scans, point-in-range joins, ordered passes, upserts
and key checks."""

from . import keys, ranges, scan, sequential

__all__ = ["keys", "ranges", "scan", "sequential"]
