"""Tests line deduplication against a reference that compares each line with all earlier lines."""

import random
import re
from array import array
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split, transform

from tarnflow.llm.line_dedup import remove_repeated_lines
from tarnflow.llm.queries import deduplicated_lines
from tarnflow.llm.set_filters import add_rarity_sort_keys
from tarnflow.llm.set_join import SetSimilarityJoin
from tests.llm.support import generate_words, read_table_rows, make_documents_df
from tests.support.losses import losing_executor_data
from tests.support.rows import get_executed_plan


def reference_dedup(texts, threshold=0.8):
    """Drop lines whose Jaccard similarity to any earlier line reaches the threshold, using an inverted index."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    postings = defaultdict(lambda: array("q"))
    sizes = array("q")
    results = []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line.lower()))
            overlaps = np.bincount(
                np.concatenate([array("q"), *(postings[word] for word in words)]),
                minlength=len(sizes),
            )
            if (
                not words
                or (
                    denominator * overlaps
                    < numerator * (np.array(sizes) + len(words) - overlaps)
                ).all()
            ):
                kept_lines.append(line)
            for word in words:
                postings[word].append(len(sizes))
            sizes.append(len(words))
        results.append("\n".join(kept_lines))
    return results


def generate_near_duplicate_corpus(seed):
    """Generate documents of shuffled lines from every size class, with variants above and below the threshold."""
    rng = random.Random(seed)
    lines = []
    for size in (1, 2, 4, 5, 9, 10, 20, 58, 66, 72, 150, 170, 400):
        base = generate_words(size, size, vocabulary=30 * size)
        for _ in range(25):
            num_dropped, num_added = (rng.randint(0, size // 4 + 1) for _ in range(2))
            words = rng.sample(base, max(size - num_dropped, 0)) + generate_words(
                rng.random(), num_added, 30 * size
            )
            lines.append(" ".join(words))
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]


@pytest.mark.parametrize(("threshold", "block_postings"), [(0.8, 1000), (0.7, 3)])
def test_dedup_matches_brute_force(spark, threshold, block_postings):
    texts = generate_near_duplicate_corpus(threshold)
    actual = remove_repeated_lines(
        make_documents_df(spark, texts), threshold, block_postings=block_postings
    ).collect()
    assert [row.text for row in sorted(actual)] == reference_dedup(texts, threshold)
    assert 60 < sum(len(row.removed_lines) for row in actual) < 280


def test_query_matches_brute_force_under_executor_data_loss(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    with losing_executor_data(spark):
        actual = sorted(deduplicated_lines(spark, sample_dir).collect())
    assert [row.text for row in actual] == reference_dedup(
        [doc["text"] for doc in docs]
    )


def test_handles_edge_cases_duplicate_chains_and_exact_threshold(
    spark, nothing_fits_a_broadcast
):
    long_line = " ".join(generate_words(1, 20_000, 10**6))
    rows = [
        (
            1,
            "a b c d\n\n \t\nA  d\tC b\r\n\na b c d e\na b c d e f",
            "a b c d\n\n \t\n",
            [3, 5, 6],
        ),
        (2, "p q r\np q r s", "p q r\np q r s", []),
        (3, None, None, []),
        (4, "", "", []),
        *[(5, "twice\np q r", "twice", [1])] * 2,
        (6, f"{long_line}\n{long_line} more", long_line, [1]),
        (7, "\n".join(["again"] * 3000), "again", list(range(1, 3000))),
        (None, "twice\nlast", "last", [0]),
    ]
    docs_df = spark.createDataFrame(
        [(n, *row[:2]) for n, row in enumerate(rows)],
        "place int, doc_id bigint, text string",
    )
    actual = sorted(
        remove_repeated_lines(
            docs_df.withColumns({"lines": lit(1), "n_lines": lit("old")})
        ).collect()
    )
    assert [(row.doc_id, row.text, row.removed_lines) for row in actual] == [
        (row[0], *row[2:]) for row in rows
    ]
    assert [row.n_lines for row in actual] == [7, 2, 0, 1, 2, 2, 2, 3000, 2]


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    verify = SetSimilarityJoin._verified
    monkeypatch.setattr(
        SetSimilarityJoin,
        "_verified",
        lambda *args: pair_counts.append(args[1].count()) or verify(*args),
    )
    texts = [" ".join([*generate_words(2, 30), f"visitor{i}"]) for i in range(500)]
    actual = sorted(
        remove_repeated_lines(
            make_documents_df(spark, texts), block_postings=100
        ).collect()
    )
    assert [row.text for row in actual] == [texts[0]] + [""] * 499
    assert sum(pair_counts) < 10 * 500


def test_tokens_are_ordered_from_rare_to_common(spark):
    token_lists = [["usual", "common", "rare"], ["rare"], ["usual"], ["common"]]
    token_lists += [["common", "usual"]] * 7 + [["common"]] * 50
    sets_df = spark.createDataFrame(
        enumerate(token_lists), "set_no int, tokens array<string>"
    )
    keyed_df = add_rarity_sort_keys(
        sets_df.withColumn("hashes", transform("tokens", lambda token: F.hash(token)))
    )
    combined_keys, *single_token_keys = (
        row.keys for row in sorted(keyed_df.collect())[:4]
    )
    assert combined_keys == [keys[0] for keys in single_token_keys]


@pytest.mark.parametrize("salted", [False, True])
def test_join_does_not_copy_frequency_table_into_each_row(
    spark, request, monkeypatch, salted
):
    if salted:
        request.getfixturevalue("nothing_fits_a_broadcast")
    postings = []
    join = SetSimilarityJoin._with_any_partner
    monkeypatch.setattr(
        SetSimilarityJoin,
        "_with_any_partner",
        lambda *args: postings.append(args[1]) or join(*args),
    )
    SetSimilarityJoin(
        make_documents_df(spark, ["a b", "a b", "c"]).toDF("place", "text"),
        lambda text: split(text, " "),
        0.8,
    )
    plan = get_executed_plan(*postings)
    assert "Subquery" in plan and "AS grades" not in plan
