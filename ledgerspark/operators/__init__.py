"""Warehouse transformations: DataFrame-to-DataFrame functions that do not write tables."""
