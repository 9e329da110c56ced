"""Operators that turn a raw web corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to the tables in a
data directory. Nothing else in the library depends on this package.

When an operator passes its input columns through, any columns it adds overwrite input columns of
the same name. All other input columns are preserved, regardless of their names.
"""
