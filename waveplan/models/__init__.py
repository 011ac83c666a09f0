"""Spark ML and count-based models trained on the migration's own data."""
