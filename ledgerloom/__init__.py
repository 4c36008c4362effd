"""A card-transaction data lake on Apache Spark: loads daily CSV feeds into Bronze, Silver and Gold, and builds reports."""

__version__ = "0.1.0"
