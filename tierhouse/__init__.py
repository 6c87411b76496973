"""Bronze, silver and gold tables for retail orders, built and analysed with PySpark."""

__version__ = "0.1.0"
