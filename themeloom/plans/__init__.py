"""Batch jobs.

Each job is a function that takes a Spark session and a data directory and returns a DataFrame.
Jobs that write data also take an ``output`` directory, which defaults to a new subdirectory of the
shared directory.
"""
