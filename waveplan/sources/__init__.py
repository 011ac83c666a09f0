"""Utilities for reading exports and incoming files, and for writing tables."""
