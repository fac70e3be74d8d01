"""Tests SimHash clustering against a brute-force reference that compares every pair."""

import random
import re
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit
from xxhash import xxh64_intdigest

from tarnflow.llm.queries import simhash_classes
from tarnflow.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from tarnflow.operators.components import find_connected_components
from tarnflow.scratch import materialize
from tests.llm.support import generate_words, read_table_rows, make_documents_df

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints):
    """Label each fingerprint with the lowest index in its component, linking pairs within Hamming distance 4."""
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(fingerprints), 2)
        if (x ^ y).bit_count() <= 4
    ]
    labels = list(range(len(fingerprints)))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_covering_masks_guarantee_collision_within_hamming_distance(distance):
    masks = np.array(build_covering_masks(distance)).view(np.uint64)
    single_bits = [1 << bit for bit in range(64)]
    differences = np.array(
        [reduce(or_, bits, 0) for bits in combinations(single_bits, distance)],
        np.uint64,
    )
    assert reduce(or_, (differences & mask == 0 for mask in masks)).all()
    assert np.bitwise_count(masks).min() >= 32


def test_query_matches_brute_force(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    ids = [doc["doc_id"] for doc in docs]
    expected = [
        (doc_id, f"{fp:016x}", ids[root])
        for doc_id, fp, root in zip(
            ids, fingerprints, reference_connected_components(fingerprints)
        )
    ]
    assert sorted(map(tuple, simhash_classes(spark, sample_dir).collect())) == expected
    assert len({component_id for _, _, component_id in expected}) < len(
        set(fingerprints)
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "one",
        "É",
        "é",
        "a  b\x0bc",
        "a\xa0b\x1cc",
        " ".join(generate_words(1, 400_000)),
    ]
    rows = sorted(cluster_near_duplicates(make_documents_df(spark, texts)).collect())
    assert [row.fingerprint & ALL_BITS for row in rows] == [
        reference_fingerprint(text) for text in texts
    ]
    assert [row.component_id for row in rows] == [0, 0, 0, 3, 3, 5, 6, 7, 8, 9]


def test_tiling_large_buckets_preserves_connectivity_of_clusters_and_chains(spark):
    rng = random.Random(5)
    cluster = {sum(1 << bit for bit in rng.sample(range(26), 7)) for _ in range(400)}
    chain = [rng.getrandbits(63)]
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(63), 4)))
    fingerprints = sorted({*cluster, *chain})
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    roots = dict(
        find_connected_components(
            materialize(build_fingerprint_edges(fingerprints_df, 4, block_size=3))
        ).collect()
    )
    assert [roots.get(fp, fp) for fp in fingerprints] == [
        fingerprints[root] for root in reference_connected_components(fingerprints)
    ]


def test_dedup_keeps_one_row_per_cluster_with_all_columns(
    spark, nothing_fits_a_broadcast
):
    base = " ".join(generate_words(2, 3000))
    other = " ".join(generate_words(3, 50))
    rows = [
        (7, base),
        (3, base + " more"),
        (3, base + " more"),
        (None, base),
        (None, other),
        (8, None),
        (9, ""),
    ]
    rows += [(100 + i, base) for i in range(40)] + [(3, "another text of the same id")]
    colliding_columns = {
        "key": lit("k"),
        "row": create_map(lit("a"), lit(1)),
        "fingerprint": lit("f"),
    }
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        colliding_columns
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (3, base + " more"),
        (3, "another text of the same id"),
        (None, other),
        (8, None),
    ]
    assert sorted(map(repr, map(tuple, deduped_df.collect()))) == sorted(
        repr((*row, "k", {"a": 1}, "f")) for row in expected
    )
