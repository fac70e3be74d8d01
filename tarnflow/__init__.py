"""An event data lake on Spark: topics, a date-partitioned raw zone, a Parquet zone, and monitoring reports."""

__version__ = "0.1.0"
