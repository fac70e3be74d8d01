"""Readers for the corpus tables, stored in one directory as NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.sources.tables import repartition_if_needed, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning if needed for expensive per-document processing."""
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"),
        table_path(data_dir, "documents"),
    )
