"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns its result. Jobs that write output
also take ``out_dir``; if it is omitted, the output exists only for the lifetime of the application.
"""
