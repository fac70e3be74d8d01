"""Checkpointing, staging and caching of intermediate results that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tarnflow.session import with_defaults
from tarnflow.sources.filesystem import StorePath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Unless this is enabled, AQE cannot coalesce small shuffle partitions in a cached plan's output.
_CACHE_REPARTITION_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, initializing it if needed. It must be configured outside local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tarnflow-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    StorePath(spark, scratch_dir).make_temporary_folder()
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute an aggregate metric in the same pass. A null metric is returned as 0."""
    observation = Observation()
    checkpointed = materialize(rows.observe(observation, metric.alias("measure")))
    return checkpointed, observation.get.get("measure") or 0


def stage_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Stage a wide DataFrame as a temporary Parquet table so later reads benefit from column pruning."""
    spark = rows.sparkSession
    staging_path = f"{create_scratch_folder(spark, prefix)}/rows"
    rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as each query finishes. Intended for chains of materialized steps."""
    return with_defaults(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    with with_defaults(rows.sparkSession, {_CACHE_REPARTITION_SETTING: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
