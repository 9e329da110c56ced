"""Streaming jobs that incrementally update stored tables.

Each job processes all available data and returns the resulting table, or keeps running if
``poll_seconds`` is set. Restarting with the same ``output`` directory resumes from the checkpoint
without losing or duplicating rows. No watermark is set because late rows must be included.
"""
