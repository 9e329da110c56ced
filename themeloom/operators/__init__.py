"""Transformations that take DataFrames and settings, independent of input and output paths."""
