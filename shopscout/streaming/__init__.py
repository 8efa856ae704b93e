"""Structured Streaming jobs.

Each job takes a session, an input directory, an output directory and a ``Feed``. It processes all
available data and returns the table it maintains. Rerunning a job with the same output directory
resumes from its checkpoint.
"""
