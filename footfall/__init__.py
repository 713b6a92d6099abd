"""PySpark clickstream, customer and review analytics for an online shop."""

__version__ = "0.1.0"
