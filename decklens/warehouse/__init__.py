"""Transformations and storage for the five month-partitioned tables derived from run records."""
