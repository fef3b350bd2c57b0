"""Batch analyses and table maintenance over the stored tables."""
