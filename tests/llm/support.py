"""Shared helpers for building small corpora and verifying operator results."""

import random

import duckdb
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def make_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def generate_words(seed, length, vocabulary=5000):
    """Generate a reproducible list of synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(statement, data_dir):
    """Run a DuckDB statement against the corpus tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()
