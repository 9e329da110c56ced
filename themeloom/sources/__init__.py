"""Readers and writers: input tables, CSV exports, text lines, matrices, models and job output."""
