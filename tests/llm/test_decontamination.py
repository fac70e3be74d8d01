"""Test benchmark overlap detection against a brute-force sliding window search."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tarnflow.llm.decontamination import drop_contaminated, mark_contaminated
from tarnflow.llm.plain_sql import get_sql_statement
from tarnflow.llm.queries import benchmark_overlap
from tests.llm.support import run_duckdb_query, generate_words, make_documents_df
from tests.support.rows import get_executed_plan

ITEM_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_overlap(text, items, window_words=10):
    words = reference_tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = reference_tokenize(item)
        length = min(len(item), window_words)
        windows = (
            {
                tuple(item[start : start + length])
                for start in range(len(item) - length + 1)
            }
            if item
            else set()
        )
        for start in range(len(words)):
            if tuple(words[start : start + length]) in windows:
                matched_positions.update(range(start, start + length))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions),
    )


@pytest.mark.parametrize("salted", [False, True])
def test_matches_brute_force_search(spark, request, salted):
    if salted:
        request.getfixturevalue("nothing_fits_a_broadcast")
    rng = random.Random(1)
    question = generate_words(7, 14)
    # With a two-word vocabulary, nearly every shingle matches, so only the exact comparison rules out false positives.
    items = [(size, " ".join(rng.choices("ab", k=size))) for size in (7, 9, 10, 11, 25)]
    items += [
        (30, " ".join(question)),
        (31, " ".join(question[2:])),
        (31, " ".join(question[2:])),
        (32, "Élan"),
    ]
    items += [(33, "x y 😀"), (None, "no id"), (34, None), (35, "?!")]
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    texts += [
        None,
        "",
        "élan",
        "ÉLAN, X_y 😀",
        "y 😀",
        "has NO-ID",
        " ".join(question[:9]),
        "-".join(question[1:11]),
    ] * 2
    texts.append(" ".join(generate_words(8, 30_000) + question).upper())

    docs = make_documents_df(spark, texts).withColumns(
        {"digest": lit(1), "contaminated": lit("old")}
    )
    result = sorted(
        mark_contaminated(docs, spark.createDataFrame(items, ITEM_SCHEMA)).collect()
    )
    assert [tuple(row[3:]) for row in result] == [
        reference_overlap(text, items) for text in texts
    ]


@pytest.mark.parametrize("window_words", [3, 5, 13])
def test_detects_windows_shorter_and_longer_than_shingle_at_text_boundaries(
    spark, window_words
):
    item = generate_words(3, 20)
    # Make the middle of the item frequent, so that its first and last shingles become the anchors of their windows.
    texts = [" ".join(item[1:-1])] * 3
    for excerpt in (
        item[:window_words],
        item[-window_words:],
        item[: window_words - 1],
    ):
        texts += [
            " ".join(words)
            for words in (
                excerpt,
                excerpt + generate_words(4, 15),
                generate_words(4, 15) + excerpt,
            )
        ]
    items = [(1, " ".join(item))]
    result = mark_contaminated(
        make_documents_df(spark, texts),
        spark.createDataFrame(items, ITEM_SCHEMA),
        window_words,
    )
    assert [row[2:] for row in sorted(result.collect())] == [
        reference_overlap(text, items, window_words) for text in texts
    ]


def test_search_scans_documents_once_without_shuffling_text(
    spark, sample_dir, nothing_fits_a_broadcast, monkeypatch
):
    docs, benchmark = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plans, checkpoint = [], type(docs).checkpoint
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    drop_contaminated(docs, benchmark)
    [search_plan] = [
        plan
        for plan in plans
        if "documents.parquet" in plan and "regexp_extract_all" in plan
    ]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", search_plan) == [
        "_groupingexpression"
    ]


def test_drops_contaminated_rows_and_keeps_all_for_empty_benchmark(spark):
    rows = [(1, "the Answer"), (1, "clean"), (1, "clean"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, "answer")], ITEM_SCHEMA)
    assert drop_contaminated(docs, benchmark).collect() == docs.collect()[1:]
    assert drop_contaminated(docs, benchmark.limit(0)).collect() == docs.collect()


def test_query_matches_reference_sql(spark, sample_dir):
    columns, expected = run_duckdb_query(
        get_sql_statement("benchmark_overlap"), sample_dir
    )
    result = benchmark_overlap(spark, sample_dir)
    assert result.columns == columns
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert any(row[-1] for row in expected)
