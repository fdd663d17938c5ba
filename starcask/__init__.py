"""A sales and stock warehouse on PySpark: staging, cleaning layers, star schema and analysis."""

__version__ = "0.1.0"
