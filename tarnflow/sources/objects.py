"""File operations that Spark's readers and writers lack: writing to exact keys, and handling empty or hidden files.

All operations run on the executors. Objects are streamed in chunks and never fully loaded into memory. An object only
appears under its key once it is complete, so a failed or retried task leaves no partial copy.
"""

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from posixpath import dirname

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, floor, lit, sha2

from tarnflow.functions.keys import DAY_PARTITION_COLUMNS, RAW_SUFFIX
from tarnflow.scratch import materialize, create_scratch_folder
from tarnflow.session import register_module_by_value
from tarnflow.sources.filesystem import create_local_dataframe
from tarnflow.sources.stores import store_at

register_module_by_value(__name__)

BYTES_PER_TASK = 256 * 1024 * 1024
LINES_PER_PART = 50_000
CHUNK_BYTES = 8 * 1024 * 1024
_WRITE_RESULT_SCHEMA = (
    "object_key string, copied_lines bigint, copied_bytes bigint, error string"
)
_WRITE_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "copied_lines": pa.int64(),
        "copied_bytes": pa.int64(),
        "error": pa.string(),
    }
)


def list_objects(
    spark: SparkSession, root: str, day_folders: Sequence[str] | None = None
) -> DataFrame:
    """List the `object_key`, `size_bytes` and `modified_at` of a zone's files, including empty ones.

    The given day folders (all by default) are listed on the executors. Names that start with `_` or `.` are treated
    as metadata and skipped, unless they have the raw file suffix.
    """
    store = store_at(spark, root)
    fs, base = store.open()
    folders = (
        _list_folders(fs, base)
        if day_folders is None
        else [(f"{base}/{day}", True) for day in day_folders]
    )

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        executor_fs, _ = store.open()
        for folder in (row for batch in batches for row in batch.to_pylist()):
            if entries := list(_iter_files(executor_fs, **folder)):
                columns = zip(
                    *[
                        (entry.path[len(base) + 1 :], entry.size, entry.mtime)
                        for entry in entries
                    ]
                )
                yield pa.record_batch(
                    list(columns), ["object_key", "size_bytes", "modified_at"]
                )

    folders_df = create_local_dataframe(spark, folders, "folder string, deep boolean")
    return folders_df.mapInArrow(
        list_partition, "object_key string, size_bytes bigint, modified_at timestamp"
    )


def with_checksums(objects: DataFrame, root: str, total_bytes: int) -> DataFrame:
    """Add a `checksum` column with the SHA-256 of each object's contents. Objects are read lazily."""
    store = store_at(objects.sparkSession, root)

    def checksum_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, base = store.open()
        for batch in batches:
            checksums = [
                _compute_checksum(fs, f"{base}/{key}")
                for key in batch["object_key"].to_pylist()
            ]
            yield batch.append_column("checksum", pa.array(checksums, pa.string()))

    schema = objects.withColumn("checksum", lit(None).cast("string")).schema
    return _repartition_by_key(objects, total_bytes).mapInArrow(
        checksum_partition, schema
    )


def read_line_objects(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Read `object_key`, `line_no` and `line_text` from hidden files, which Spark's readers skip."""
    store = store_at(spark, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = store.open()
        for key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            with io.BufferedReader(
                fs.open_input_stream(f"{base}/{key}", compression=None)
            ) as stream:
                start_line_no = 1
                while lines := [
                    line.removesuffix(b"\n") for line in stream.readlines(CHUNK_BYTES)
                ]:
                    columns = [
                        [key] * len(lines),
                        range(start_line_no, start_line_no + len(lines)),
                        lines,
                    ]
                    yield pa.record_batch(
                        columns, ["object_key", "line_no", "line_text"]
                    )
                    start_line_no += len(lines)

    keys_df = create_local_dataframe(spark, zip(keys), "object_key string")
    lines = keys_df.mapInArrow(
        read_partition, "object_key string, line_no bigint, line_text binary"
    )
    return lines.withColumn("line_text", col("line_text").cast("string"))


def write_line_objects(
    lines: DataFrame,
    root: str,
    strict: bool,
    total_bytes: int = 0,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Lazily write the `line_text` of each `object_key` in `line_no` order. A null line creates an empty object.

    Returns one result row per object. A write error fails the job if `strict`, and is otherwise reported in `error`.

    Only the first lines of an object are shuffled to the task that writes it. The rest are sorted and staged as part
    files in parallel, so that task only has to append their bytes.
    """
    part_key = concat_ws(
        "-", sha2("object_key", 256), floor(col("line_no") / lines_per_part)
    )
    is_tail = col("line_no") >= lines_per_part
    lines = lines.withColumn("part", lit(None).cast("string"))
    parts_root = create_scratch_folder(lines.sparkSession, "parts")
    content = lines.filter(~is_tail)
    tail_lines = lines.filter(is_tail)
    if not tail_lines.isEmpty():
        staged = tail_lines.withColumn("object_key", part_key)
        materialize(
            _write_in_order(
                staged, parts_root, parts_root, strict=True, total_bytes=total_bytes
            )
        )
        parts = tail_lines.groupBy("object_key", part_key.alias("part")).agg(
            F.min("line_no").alias("line_no")
        )
        content = content.unionByName(parts, allowMissingColumns=True)
    return _write_in_order(content, parts_root, root, strict, total_bytes)


def copy_objects(
    keys: DataFrame, source_root: str, target_root: str, strict: bool, total_bytes: int
) -> DataFrame:
    """Lazily copy each `object_key` between roots, returning the same result rows as `write_line_objects`."""
    single_part_cols = {
        "line_no": lit(1),
        "line_text": lit(None).cast("string"),
        "part": col("object_key"),
    }
    return _write_in_order(
        keys.withColumns(single_part_cols),
        source_root,
        target_root,
        strict,
        total_bytes,
    )


def _write_in_order(
    content: DataFrame, parts_root: str, root: str, strict: bool, total_bytes: int
) -> DataFrame:
    """Write objects in `line_no` order. Each row appends either its `line_text` or the contents of its `part` file."""
    stores = [store_at(content.sparkSession, folder) for folder in (parts_root, root)]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, target = (store.open() for store in stores)
        for key, runs in groupby(_iter_key_runs(batches), itemgetter(0)):
            yield _put_object(*target, key, _iter_chunks(*source, runs), strict)

    sorted_df = _repartition_by_key(content, total_bytes).sortWithinPartitions(
        "object_key", "line_no"
    )
    data = coalesce(concat("line_text", lit("\n")), lit("")).cast("binary")
    return sorted_df.select("object_key", data.alias("data"), "part").mapInArrow(
        write_partition, _WRITE_RESULT_SCHEMA
    )


def _repartition_by_key(df: DataFrame, total_bytes: int) -> DataFrame:
    """Repartition by key, sized by file bytes rather than shuffle size, as a tiny row can refer to a large file."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, total_bytes // BYTES_PER_TASK), "object_key")


def _list_entries(files: FileSystem, folder: str) -> list[FileInfo]:
    entries = files.get_file_info(FileSelector(folder, allow_not_found=True))
    return [
        entry
        for entry in entries
        if entry.base_name[0] not in "_." or entry.base_name.endswith(RAW_SUFFIX)
    ]


def _list_folders(files: FileSystem, root: str) -> list[tuple[str, bool]]:
    """List folders down to the day partition level, each with a flag for whether to list it recursively."""
    level, ancestors = [root], []
    for _ in DAY_PARTITION_COLUMNS:
        ancestors += level
        level = [
            entry.path
            for folder in level
            for entry in _list_entries(files, folder)
            if not entry.is_file
        ]
    return [(folder, False) for folder in ancestors] + [
        (folder, True) for folder in level
    ]


def _iter_files(files: FileSystem, folder: str, deep: bool) -> Iterator[FileInfo]:
    for entry in _list_entries(files, folder):
        if entry.is_file:
            yield entry
        elif deep:
            yield from _iter_files(files, entry.path, deep)


def _compute_checksum(files: FileSystem, path: str) -> str:
    with files.open_input_stream(path, compression=None) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes, list[str]]]:
    """Yield the key, concatenated lines and trailing part keys for each run of equal keys within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["object_key"])
        ends = runs.run_ends.to_pylist()
        for key, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            run = batch.slice(start, end - start)
            yield key, b"".join(run["data"].to_numpy(zero_copy_only=False)), run[
                "part"
            ].drop_null().to_pylist()


def _iter_chunks(
    fs: FileSystem, root: str, runs: Iterable[tuple[str, bytes, list[str]]]
) -> Iterator[bytes]:
    for _, data, parts in runs:
        yield data
        for part in parts:
            with fs.open_input_stream(f"{root}/{part}", compression=None) as stream:
                yield from iter(partial(stream.read, CHUNK_BYTES), b"")


def _put_object(
    fs: FileSystem, root: str, key: str, chunks: Iterable[bytes], strict: bool
) -> pa.RecordBatch:
    line_count, size_bytes, error = 0, 0, None
    try:
        if {"", ".", ".."} & set(key.split("/")):
            raise OSError(f"The key {key!r} does not name a file inside the store.")
        folder = dirname(f"{root}/{key}")
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as stream:
            for chunk in chunks:
                line_count, size_bytes = line_count + chunk.count(
                    b"\n"
                ), size_bytes + stream.write(chunk)
        fs.move(temp_path, f"{root}/{key}")
    except OSError as exc:
        if strict:
            raise
        line_count, size_bytes, error = 0, 0, str(exc)
    return pa.record_batch(
        [[key], [line_count], [size_bytes], [error]], schema=_WRITE_RESULT_ARROW_SCHEMA
    )
