"""Reusable DataFrame steps: latest rows per key, rankings."""
