"""Structured Streaming jobs that keep grids, flags and arrival statistics current."""
