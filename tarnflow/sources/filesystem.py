"""File system operations that the DataFrame API lacks, implemented with Hadoop to support any storage backend."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from posixpath import dirname
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Exceptions raised when a write to storage or a broker fails.
STORE_ERRORS = (OSError, Py4JJavaError, PySparkException)

MAX_PARALLEL_CALLS = 8

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


class StorePath:
    """A file or directory on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsc.hadoopConfiguration()
        self._new_path = self._hadoop("fs.Path")
        self._path = self._new_path(path)
        self._store = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file, which caps its read parallelism."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._settings, self._path).getBlocks().size()

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI."""
        return self._store.makeQualified(self._path).toUri().toString().rstrip("/")

    def setting(self, name: str) -> str | None:
        """Return a value from the Hadoop configuration."""
        return self._settings.get(name)

    def child_names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        return self._keys(self._store.listStatus(self._path)) if self.exists() else []

    def keys_like(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        return self._keys(
            self._store.globStatus(
                self._new_path(f"{literal_glob(self._path.toString())}/{pattern}")
            )
        )

    def size_and_time(self) -> tuple[int, int]:
        """Return the file's size in bytes and modification time in epoch milliseconds."""
        status = self._store.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def read_lines(self) -> list[str]:
        """Return the lines of a small file, or an empty list if it does not exist."""
        if not self.exists():
            return []
        stream = self._store.open(self._path)
        try:
            return stream.readAllBytes().decode().split("\n")[:-1]
        finally:
            stream.close()

    def write_lines(self, lines: Iterable[object]) -> None:
        """Write lines to a small file, overwriting any existing content."""
        stream = self._store.create(self._path)
        try:
            stream.write("".join(f"{line}\n" for line in lines).encode())
        finally:
            stream.close()

    def move_in(self, source_root: str, key_map: Mapping[str, str]) -> None:
        """Move completed files from `source_root` into this directory, overwriting existing files.

        `key_map` maps source keys to target keys. Both directories must be on the same file system.
        """
        for parent_dir in {dirname(key) for key in key_map.values()}:
            self._store.mkdirs(self._new_path(self._path, f"./{parent_dir}"))
        root = self._path.toString()

        def move_file(source_key: str) -> None:
            source = self._new_path(f"{source_root}/{source_key}")
            target = self._new_path(f"{root}/{key_map[source_key]}")
            if self._store.isFile(target):
                self._rename_over(source, target)
            elif not self._store.rename(source, target):
                raise OSError(
                    f"The store refused to move {source_key} to {target.toString()}."
                )

        parallel_map(move_file, key_map)

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted values of the `column=value` partitions directly under this path, without unescaping."""
        return [
            name.partition("=")[2]
            for name in self.child_names()
            if name.startswith(f"{column}=")
        ]

    def touch(self) -> None:
        """Create an empty marker file."""
        self._store.createNewFile(self._path)

    def make_temporary_folder(self) -> None:
        """Create the directory and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri())
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)

    @contextmanager
    def new_subfolder(self) -> Iterator[str]:
        """Yield a unique subdirectory path. It is deleted on success and kept for debugging on error."""
        subdir = self._new_path(self._path, uuid.uuid4().hex)
        yield subdir.toString()
        self._store.delete(subdir, True)

    def _rename_over(self, source, target) -> None:
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._store.getUri(), self._settings
        )
        file_context.rename(*map(self._store.makeQualified, (source, target)), options)

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def _keys(self, statuses) -> list[str]:
        """Convert file statuses to sorted relative paths.

        Paths are fetched from the JVM as one string, since a Py4J call per path would take longer than the listing.
        """
        if not statuses:
            return []
        java = self._jvm.java
        paths = self._gateway.new_array(java.lang.Object, len(statuses))
        java.lang.System.arraycopy(
            self._hadoop("fs.FileUtil").stat2Paths(statuses), 0, paths, 0, len(paths)
        )
        joined_paths = self._hadoop("util.StringUtils").join(
            "\0", java.util.Arrays.asList(paths)
        )
        prefix = f"{self._store.makeQualified(self._path).toString().rstrip('/')}/"
        return sorted(path.removeprefix(prefix) for path in joined_paths.split("\0"))


def parallel_map(
    func: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Apply `func` to each item in a thread pool, since storage calls are I/O-bound."""
    with ThreadPoolExecutor(MAX_PARALLEL_CALLS) as pool:
        return list(pool.map(func, items))


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path)


def format_store_error(error: Exception) -> str:
    """Return the first line of a storage error's message."""
    return str(getattr(error, "java_exception", error)).strip().partition("\n")[0]


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def read_parquet_or_empty(
    spark: SparkSession, root: str, schema: str, partition_dirs: list[str] | None = None
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet.

    If `partition_dirs` is given, only those directories are listed and read.
    """
    if partition_dirs == [] or not StorePath(spark, root).exists():
        return no_rows(spark, schema)
    reader = spark.read.schema(schema)
    if partition_dirs is None:
        return reader.parquet(root)
    return reader.option("basePath", root).parquet(
        *[f"{root}/{partition_dir}" for partition_dir in partition_dirs]
    )


def overwrite_partitions(
    df: DataFrame, root: str, partition_cols: list[str], file_format: str = "parquet"
) -> None:
    """Write `df` with dynamic partition overwrite, replacing only the partitions it has rows for.

    The write is idempotent, which makes every job safe to rerun.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).format(file_format).save(root)
