"""Title and link analytics for large page collections, built on PySpark."""

__version__ = "0.1.0"
