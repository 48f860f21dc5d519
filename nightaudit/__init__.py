"""Daily hotel performance pipeline on Spark: ingest payloads, apply data quality rules and serve named measures."""

__version__ = "0.1.0"
