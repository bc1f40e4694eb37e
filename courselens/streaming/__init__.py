"""Feeds, windowed counts and the streaming jobs."""
