"""Reusable DataFrame operators: running scans, global positions, lateness, interval joins."""
