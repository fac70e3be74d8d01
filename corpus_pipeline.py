"""Build a sharded training mix from raw documents: python corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the previous stage's output, and the table directory. Its result is written to
shared storage and read back, so losing an executor does not recompute earlier stages. All stages preserve the
input columns, including extra ones, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tarnflow.llm.decontamination import drop_contaminated
from tarnflow.llm.language import drop_unidentified, train_language_model
from tarnflow.llm.queries import build_standard_mix
from tarnflow.llm.sharding import Sharding
from tarnflow.llm.simhash import drop_near_duplicates
from tarnflow.llm.tables import read_corpus_table, read_documents
from tarnflow.scratch import stage_table
from tarnflow.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents it cannot identify.

    A document is dropped if it has no letters or no language accounts for half of its letters. A null `lang` only
    excludes a document from training. If no document is labelled, all documents are dropped.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of documents linked by a SimHash Hamming distance <= 4."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item. Nulls are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the standard source mix.

    A document can appear up to twice with the same id. A null source is treated as its own source.
    """
    mixer, thresholds = build_standard_mix(docs)
    return mixer.take(docs, thresholds)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards of at most 64 MiB of text. Copies of a document share a shard; nulls count as 0 bytes."""
    return Sharding(docs).assigned()


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the training mix with shard assignments."""
    return _apply(spark, sf_dir, STAGES)


def main() -> None:
    """Run the pipeline and write one file per shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards and their manifest")
    args = parser.parse_args()
    Sharding(_apply(build_session(), args.tables, STAGES[:-1])).write(args.output)


def _apply(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in stages:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main()
