"""Market and macro analytics on Spark: ingest data feeds into a typed warehouse and run analyses on it."""

__version__ = "0.2.0"
