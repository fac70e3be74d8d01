"""Builders for small synthetic test inputs."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tarnflow.schemas import TABLE_SCHEMAS

NOON = datetime(2026, 1, 1, 12)
DAY_1, DAY_2, DAY_3 = (date(2026, 1, day) for day in (1, 2, 3))

_DEFAULT_EVENT = {
    "event_id": "e",
    "event_type": "click",
    "user_id": "user_1",
    "device": "mobile",
    "location": "UK",
}
_DEFAULTS = _DEFAULT_EVENT | {
    "topic": "events",
    "partition_id": 0,
    "event_time": NOON.isoformat(),
    "folder_day": DAY_1,
    "process_name": "consumer-1",
    "log_level": "INFO",
    "group_id": "raw-writer",
}
_SEQUENCE_COLUMNS = (
    "outbox_id",
    "msg_offset",
    "commit_id",
    "line_no",
    "letter_id",
    "log_id",
    "sample_id",
)


def table(spark, table_name, rows):
    """Build a DataFrame from partial rows, filling in sequence IDs from 1, noon timestamps, and defaults or nulls."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    timestamps = {
        column.name: NOON
        for column in schema
        if column.dataType.typeName() == "timestamp"
    }
    records = [
        _DEFAULTS | timestamps | dict.fromkeys(_SEQUENCE_COLUMNS, i) | row
        for i, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(
        [tuple(row.get(column) for column in schema.names) for row in records], schema
    )


def messages(spark, *payloads, first_offset=1):
    """Build a DataFrame of messages for one topic partition from str, bytes or None payloads."""
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    rows = [
        {"msg_offset": offset, "msg_value": payload}
        for offset, payload in enumerate(encoded, first_offset)
    ]
    return table(spark, "topic_messages", rows)


def event(event_id="e", **fields):
    """Return an event as a JSON string, with `fields` overriding the defaults."""
    return json.dumps(
        _DEFAULT_EVENT
        | {"event_id": event_id, "timestamp": NOON.isoformat(), "amount": None}
        | fields
    )


def later(seconds):
    return NOON + timedelta(seconds=seconds)


def write_raw_file(root, day, file_name, *lines):
    """Append lines to a file in the given day's partition directory."""
    path = Path(root) / day.strftime("year=%Y/month=%m/day=%d") / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("a", encoding="utf-8") as file:
        file.writelines(f"{line}\n" for line in lines)
    return path


def append_source_file(df, source_dir):
    """Append a DataFrame to a streaming source directory as a single Parquet file."""
    df.coalesce(1).write.mode("append").parquet(str(source_dir))


def write_files_incrementally(data_dir, table_name, output_dir, num_files):
    """Split a table round-robin into `num_files` files, writing one per iteration and yielding its index."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    for index in range(num_files):
        pq.write_table(
            rows.take(list(range(index, len(rows), num_files))),
            Path(output_dir) / f"{index}.parquet",
        )
        yield index


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def values(df, column):
    """Collect a column's values in ascending order, nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is None, value),
    )


def list_data_files(root):
    """Map the relative path of each non-hidden file under `root` to its modification time."""
    paths = [path for path in Path(root).rglob("*") if path.is_file()]
    data_files = [
        path
        for path in paths
        if not any(part[0] in "._" for part in path.relative_to(root).parts)
    ]
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in data_files}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
