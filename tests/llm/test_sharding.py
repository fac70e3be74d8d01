"""Tests extendible hashing against a reference that recursively splits one bucket at a time."""

from collections import Counter

from pyspark.sql.functions import col, octet_length

from tarnflow.llm.addresses import HASH_BITS, address
from tarnflow.llm.queries import document_shards
from tarnflow.llm.sharding import BITS_PER_PASS, MANIFEST_FOLDER, Sharding
from tests.llm.support import read_table_rows, make_documents_df


def reference_shards(rows, max_bytes, prefix=1, depth=0):
    """Map each document ID to its shard ID, given (ID, hash address, byte size) rows."""
    if sum(row[2] for row in rows) <= max_bytes or len({row[1] for row in rows}) == 1:
        return {row[0]: f"h{bin(prefix)[3:]}" for row in rows}
    shards = {}
    for child_prefix in (2 * prefix, 2 * prefix + 1):
        child_rows = [
            row for row in rows if row[1] >> (HASH_BITS - depth - 1) == child_prefix
        ]
        shards |= reference_shards(child_rows, max_bytes, child_prefix, depth + 1)
    return shards


def test_splits_only_oversized_buckets_to_required_depth(
    spark, nothing_fits_a_broadcast
):
    docs_df = make_documents_df(spark, ["é" * (i % 50) for i in range(900)])
    hashed_rows = docs_df.select(
        "doc_id", address(col("doc_id")), octet_length("text")
    ).collect()
    assigned = Sharding(docs_df, max_bytes=100).assigned().collect()
    assert {row.doc_id: row.shard_id for row in assigned} == reference_shards(
        hashed_rows, 100
    )
    assert len(assigned) == 900
    assert max(row.shard_bytes for row in assigned) == 100
    assert max(len(row.shard_id) for row in assigned) > 1 + BITS_PER_PASS


def test_corpus_growth_only_moves_rows_to_descendant_shards(spark):
    before, after = (
        dict(
            Sharding(make_documents_df(spark, ["x" * 10] * count), 400)
            .assigned()
            .select("doc_id", "shard_id")
            .collect()
        )
        for count in (280, 330)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 280


def test_edge_case_rows_round_trip_with_one_file_per_shard(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "ab"),
        (None, "cd"),
        (3, "x" * 5000),
        (4, "fits"),
    ] + [(5, "repeated")] * 3
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "7 AS bytes", "'old' AS shard_id"
    )
    sharding = Sharding(docs_df, max_bytes=10)
    written_df = sharding.write(str(tmp_path / "shards"))
    assert Counter(written_df.select("doc_id", "text", "bytes").collect()) == Counter(
        (*row, 7) for row in rows
    )
    file_counts = Counter(
        path.parent.name for path in tmp_path.glob("shards/shard_id=*/*.parquet")
    )
    manifest = spark.read.parquet(str(tmp_path / "shards" / MANIFEST_FOLDER)).collect()
    assert file_counts == {f"shard_id={shard.shard_id}": 1 for shard in manifest}
    assert [(shard.bytes, shard.rows) for shard in manifest if shard.bytes > 10] == [
        (5000, 1)
    ]


def test_skewed_key_splits_into_overflow_pages_within_max_bytes(
    spark, small_groups_count_as_large
):
    rows = [(i if i % 3 else None, "x" * (i % 20)) for i in range(900)]
    assigned = (
        Sharding(
            spark.createDataFrame(rows, "doc_id bigint, text string"), max_bytes=200
        )
        .assigned()
        .collect()
    )
    assert Counter(row[:2] for row in assigned) == Counter(rows)
    bytes_by_shard = Counter(row.shard_id for row in assigned for _ in row.text)
    assert all(
        row.shard_bytes == bytes_by_shard[row.shard_id] <= 200 for row in assigned
    )
    assert len({row.shard_id for row in assigned if row.doc_id is None}) == 16


def test_query_assigns_every_document_exactly_once(spark, sample_dir):
    expected = [
        (doc["doc_id"], len(doc["text"].encode()))
        for doc in read_table_rows(sample_dir, "documents")
    ]
    assert sorted(
        (row.doc_id, row.bytes) for row in document_shards(spark, sample_dir).collect()
    ) == sorted(expected)
