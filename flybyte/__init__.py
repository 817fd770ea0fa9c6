"""Near-Earth object hazard analytics on Spark: raw JSON ingestion, risk scoring and monitoring."""

__version__ = "0.2.0"
