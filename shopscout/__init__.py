"""Search, indexing, catalog maintenance and recommendations for a shop directory, built on Spark."""

__version__ = "0.1.0"
