"""Labour-market analytics over French job postings ("offers"), built on PySpark."""

__version__ = "0.1.0"
