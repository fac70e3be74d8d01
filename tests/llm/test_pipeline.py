"""Tests the pipeline on a synthetic corpus with known bad records, and every query on empty tables."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tarnflow.llm import queries
from tarnflow.scratch import stage_table
from tests.llm.support import DOCUMENT_SCHEMA
from tests.support.losses import losing_executor_data

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne"),
    "bb": ("sch", "ör", "zy", "pf", "äg"),
}
BENCHMARK_QUESTION = (
    "which of these twelve words would a careful reader never have guessed"
)
QUERIES = (
    queries.simhash_classes,
    queries.nearest_embeddings,
    queries.personal_data,
    queries.document_shards,
    queries.document_languages,
    queries.deduplicated_lines,
    queries.benchmark_overlap,
    queries.source_mix,
    corpus_pipeline.run,
)


def generate_text(lang, seed, num_words=200):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write 60 clean documents, one unlabelled document and records the stages must drop; return the directory."""
    long_text = generate_text("aa", 0, 30_000)
    langs = list(SYLLABLES)
    sources = ("a", "b", "b", None, None, None)
    rows = [(0, long_text, "aa", "a")]
    rows += [
        (n, generate_text(langs[n % 2], n), langs[n % 2], sources[n % 6])
        for n in range(1, 60)
    ]
    rows += [(60, generate_text("bb", 60), None, "a"), rows[5]]
    rows += [(70, None, "aa", "a"), (71, "", "aa", "a"), (72, "1234 !!", None, None)]
    rows += [
        (80, rows[1][1].replace(" ", "\n"), "bb", "b"),
        (81, f"{long_text} kalomi", "aa", "b"),
    ]
    rows += [(90, f"{generate_text('aa', 90)} {BENCHMARK_QUESTION.upper()}", "aa", "a")]
    data_dir = tmp_path_factory.mktemp("planted")
    docs_df = spark.createDataFrame([(*row, None) for row in rows], DOCUMENT_SCHEMA)
    docs_df.withColumns({"row": lit(1), "size": lit("x")}).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stage_results(spark, planted_dir):
    results = [spark.read.parquet(f"{planted_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stage_table(stage(spark, results[-1], planted_dir), name))
    return results


def test_each_stage_drops_only_expected_rows(stage_results):
    id_counts = [
        Counter(row.doc_id for row in docs_df.collect()) for docs_df in stage_results
    ]
    raw, lang_filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert sorted((raw - lang_filtered).elements()) == [70, 71, 72]
    assert sorted((lang_filtered - deduplicated).elements()) == [5, 80, 81]
    assert sorted(decontaminated.elements()) == list(range(61))
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sharded == mixed
    assert all(
        docs_df.dtypes == stage_results[0].dtypes for docs_df in stage_results[:-1]
    )


def test_pipeline_output_is_unchanged_under_executor_data_loss(
    spark, planted_dir, stage_results
):
    with losing_executor_data(spark):
        actual = corpus_pipeline.run(spark, planted_dir).collect()
    assert Counter(actual) == Counter(stage_results[-1].collect())


@pytest.fixture(scope="module")
def no_rows_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-rows")
    for table in ("documents", "benchmark", "embeddings"):
        spark.read.parquet(f"{sample_dir}/{table}.parquet").limit(0).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
