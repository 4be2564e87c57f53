"""Structured Streaming jobs.

Each job stores its tables and checkpoints under one target folder and resumes from there. By default a
job processes all available input and returns its output table; with ``live=True`` it keeps running.
"""
