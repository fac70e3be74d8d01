"""Structured logging. The JSON lines match the `service_logs` schema, so monitoring reports can read them."""

import json
import logging
import secrets
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tarnflow.schemas import TABLE_SCHEMAS

LOGGER = logging.getLogger("tarnflow")
LOGGER.addHandler(logging.NullHandler())


def log_event(message: str, level: int = logging.INFO, **details: object) -> None:
    """Log a fixed message, such as `save_ok`, with `details` as structured fields."""
    LOGGER.log(level, message, extra={"details": details})


def topic_list(rows: DataFrame) -> str:
    """Return the distinct topics in `rows`, sorted and comma-separated, for a log record's `topic` field."""
    return ",".join(
        sorted(row.topic for row in rows.select("topic").distinct().collect())
    )


class ServiceLogFormatter(logging.Formatter):
    """Formats log records as JSON lines. IDs increment from a random start to avoid collisions between processes."""

    def __init__(self, process_name: str) -> None:
        super().__init__()
        self._process_name = process_name
        self._ids = count(secrets.randbits(62))

    def format(self, record: logging.LogRecord) -> str:
        row = {
            "log_id": next(self._ids),
            "process_name": self._process_name,
            "logged_at": datetime.fromtimestamp(
                record.created, timezone.utc
            ).isoformat(),
            "log_level": record.levelname,
            "message": record.getMessage(),
            "extra": getattr(record, "details", None),
        }
        return json.dumps(row, default=str)


def read_service_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read log files as a `service_logs` table, dropping lines without a `log_id`, such as Spark's own output."""
    return (
        spark.read.schema(TABLE_SCHEMAS["service_logs"])
        .json(path)
        .dropna(subset=["log_id"])
    )
