"""A PySpark data warehouse for cards and loans: load, cleanse, maintain, bill and report."""

__version__ = "0.1.0"
