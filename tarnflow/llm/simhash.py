"""Near-duplicate clustering with SimHash, using covering locality-sensitive hashing (LSH) to generate candidates.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Two fingerprints within the
Hamming radius collide under at least one mask, so the clusters match those of an all-pairs comparison.
"""

import random
import re
from collections.abc import Iterator
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tarnflow.llm.frames import pack_rows, document_join_key, unpack_rows
from tarnflow.operators.components import find_connected_components, union_find
from tarnflow.operators.joins import Lookup, lookup_join
from tarnflow.scratch import materialize, materialize_with_metric

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
BLOCK_SIZE = 1024
MASKED_ROWS_PER_TASK = 1_000_000

# Matches a chunk of about 1 MB, extended to the next word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    Rows are connected when their fingerprints differ in at most `max_distance` bits. Null and blank texts have
    fingerprint 0 and are clustered like any other. Each input row yields one output row based on its own text, even
    for duplicate rows or ids. Null ids are excluded from the minimum. Other columns are ignored, and empty input
    returns an empty result.
    """
    fingerprints = docs.select(
        col(id_column).alias("id"), fingerprint(col(text_column), shingle_words)
    )
    members = _assign_clusters(fingerprints, max_distance)
    clusters = members.groupBy("class").agg(
        F.min("id").alias("smallest"), count("*").alias("rows")
    )
    labeled = lookup_join(
        members, clusters.filter(col("rows") > 1).drop("rows"), ["class"], "left"
    )
    return labeled.select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("smallest", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from `cluster_near_duplicates`, preserving all columns.

    If several rows share that id, only one is kept. Null and blank texts fall into the same cluster. Only the keys of
    rows to drop are joined back to the documents.
    """
    key = document_join_key(id_column, text_column)
    members = _assign_clusters(
        docs.select(key.alias("key"), fingerprint(col(text_column), shingle_words)),
        max_distance,
    )
    canonical_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    clusters = (
        members.groupBy("class")
        .agg(canonical_key.alias("first"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    duplicates = lookup_join(members, clusters.drop("rows"), ["class"])
    key_counts = materialize(
        duplicates.groupBy("key", (col("key") == col("first")).alias("stays")).count()
    )

    packed = pack_rows(docs, key=key)
    deduplicated = lookup_join(
        packed,
        key_counts.filter(~col("stays") | (col("count") > 1)),
        ["key"],
        "left_anti",
    )
    tied_keys = Lookup(key_counts.filter(col("stays") & (col("count") > 1)))
    if not tied_keys.is_empty():
        deduplicated = deduplicated.unionByName(
            tied_keys.join(packed, ["key"], "left_semi").dropDuplicates(["key"])
        )
    return unpack_rows(deduplicated)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long, setting each bit that is set in over half of its XXH64 shingle hashes.

    Text is tokenized on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle is one shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary")).alias("fingerprint")


def build_covering_masks(max_distance: int) -> list[int]:
    """Build signed 64-bit masks such that any `max_distance` bits are all unset in at least one mask.

    Each bit is assigned a non-zero vector of `max_distance` + 1 bits, and mask v sets the bits (about half) whose
    vector has an odd inner product with v. Any `max_distance` vectors are too few to span the space, so some v is
    orthogonal to all of them.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    bit_vectors = list(
        zip(
            range(FINGERPRINT_BITS),
            cycle(
                random.Random(0).sample(vectors, min(FINGERPRINT_BITS, len(vectors)))
            ),
        )
    )
    masks = [
        sum(
            (bit_vector & vector).bit_count() % 2 << bit
            for bit, bit_vector in bit_vectors
        )
        for vector in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build edges (`node`, `parent`) between distinct fingerprints, with the same connectivity as all matching pairs.

    Skewed buckets are split into blocks of about `block_size`, and each pair of blocks is compared in its own tile,
    which bounds how much of a bucket one task holds. Tiles emit a spanning forest instead of every matching pair.
    """
    masked = fingerprints.select(
        "fingerprint", explode(lit(build_covering_masks(max_distance))).alias("mask")
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    bucketed = masked.select("fingerprint", bucket.alias("bucket"))
    block_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1))
    salted = lookup_join(
        bucketed, block_counts.filter(col("blocks") > 1), ["bucket"], "left"
    ).select(
        "bucket",
        "fingerprint",
        pmod(xxhash64("fingerprint"), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    tiles = salted.groupBy(
        xxhash64("bucket", least("own", "other"), greatest("own", "other")).alias(
            "tile"
        )
    )
    members = tiles.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _spanning_forest(batch["members"], max_distance)

    return members.select("members").mapInArrow(
        generate_edges, "node bigint, parent bigint"
    )


def _assign_clusters(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add `class`, the minimum fingerprint in each connected component. Only distinct fingerprints are compared."""
    fingerprints, row_count = materialize_with_metric(fingerprints, count("*"))
    # Each fingerprint is exploded into one row per mask, a fan-out that adaptive query execution cannot anticipate.
    num_partitions = (
        row_count * len(build_covering_masks(max_distance)) // MASKED_ROWS_PER_TASK + 1
    )
    edges = build_fingerprint_edges(
        materialize(
            fingerprints.select("fingerprint").distinct().repartition(num_partitions)
        ),
        max_distance,
    )
    roots = find_connected_components(materialize(edges)).toDF("fingerprint", "class")
    return lookup_join(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "class", coalesce("class", "fingerprint")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, shingle_count, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    if words and not shingle_count:
        return _simhash(text, len(words))
    return np.packbits(2 * bit_counts > shingle_count).view(np.int64).item()


def _spanning_forest(tiles: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest of the matches within tiles, comparing all tiles at once at increasing index offsets."""
    members = tiles.flatten().to_numpy()
    bits = members.view(np.uint64)
    sizes = tiles.value_lengths().to_numpy()
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_indices = np.unique(members, return_inverse=True)
    root = np.arange(len(nodes))
    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < tile_end[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        root = union_find(root, node_indices[matches], node_indices[matches + offset])
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )
