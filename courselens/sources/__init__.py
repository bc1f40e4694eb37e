"""Readers for exported tables and raw files, and text sinks."""
