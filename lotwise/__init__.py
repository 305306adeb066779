"""Property-sale analytics on Spark: ingestion, cleaning, features, price models and reports."""

__version__ = "0.1.0"
