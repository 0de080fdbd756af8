"""PySpark jobs for ranking, extraction, classification, recommendation and streaming ingestion."""

__version__ = "0.1.0"
