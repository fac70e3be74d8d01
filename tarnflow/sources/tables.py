"""Readers for the platform's tables, each exported to a shared folder as a NAME.parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.schemas import TABLE_SCHEMAS
from tarnflow.sources.filesystem import StorePath

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# By default a stream silently skips new files with a modification time over a week old, such as restored files.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if needed to parallelize JSON parsing."""
    return repartition_if_needed(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or a growing folder from the start. By default, batch size scales with the core count."""
    if StorePath(spark, path).is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": default_bytes}
    )
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place with its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table, repartitioning it if needed to parallelize JSON parsing."""
    return repartition_if_needed(
        stream_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if scanning `path` would leave most cores idle. Otherwise return it unchanged."""
    spark = df.sparkSession
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if has_too_few_row_groups(spark, path)
        else df
    )


def has_too_few_row_groups(spark: SparkSession, path: str) -> bool:
    """Return whether a table is a single file with too few row groups to use half of the cores."""
    source = StorePath(spark, path)
    return (
        source.is_file()
        and source.row_groups() < spark.sparkContext.defaultParallelism / 2
    )
