"""Exact top-k search by inner product.

Queries and data are hash-partitioned into blocks of bounded size. Each (query block, data block) pair is processed by
one task, which indexes both as cover trees and runs a dual-tree search. Each pair emits at most k rows per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)
from pyspark.sql.types import IntegralType

from tarnflow.llm.cover_tree import CoverTree, Matches, search
from tarnflow.scratch import materialize_with_metric

DATA_BLOCK_VALUES = 2**20
QUERY_BLOCK_VALUES = 2**20

# Larger components are treated as infinite because their squares could overflow.
_MAX_COMPONENT = 1e150
_MAX_EXACT_DOUBLE_INT = 2**53
_INT64_INFO = np.iinfo(np.int64)


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    query_block_values: int = QUERY_BLOCK_VALUES,
    data_block_values: int = DATA_BLOCK_VALUES,
) -> DataFrame:
    """Return up to k top-scoring data rows per query as `query_id`, one-based `rank`, `match_id` and `score`.

    Ties are broken by the smaller id. `skip_own_id` excludes the data row with the same id as the query. If both
    inputs have integer vectors, the score is an exact long clamped to the int64 range; otherwise it is a double.
    Block sizes are approximate and measured in vector components, regardless of dimension.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    element_type = "bigint" if is_integral else "double"
    queries, num_query_values = _prepare_vectors(
        queries, id_column, vector_column, element_type
    )
    data, num_data_values = _prepare_vectors(
        data, id_column, vector_column, element_type
    )
    block_counts = {
        "query_block": num_query_values // query_block_values + 1,
        "data_block": num_data_values // data_block_values + 1,
    }

    def search_cogroup(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        return _search_block_pair(
            query_rows,
            data_rows,
            k,
            skip_own_id,
            np.int64 if is_integral else np.float64,
        )

    block_pairs = _replicate_to_block_pairs(
        queries, "query_block", block_counts
    ).cogroup(_replicate_to_block_pairs(data, "data_block", block_counts))
    candidates = block_pairs.applyInArrow(
        search_cogroup, f"query_id bigint, match_id bigint, score {element_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "match_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "match_id", "score"
    ).filter(col("rank") <= k)


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> tuple[DataFrame, int]:
    """Return one valid `vector` per `id` and the total value count (components plus one per row)."""
    typed_df = df.select(
        col(id_column).cast("bigint"), col(vector_column).cast(f"array<{element_type}>")
    )
    is_finite = forall(
        "vector", lambda component: F.abs(component.cast("double")) < _MAX_COMPONENT
    )
    valid_df = typed_df.toDF("id", "vector").filter(col("id").isNotNull() & is_finite)
    return materialize_with_metric(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")),
        F.sum(size("vector") + 1),
    )


def _replicate_to_block_pairs(
    df: DataFrame, block_column: str, block_counts: dict[str, int]
) -> GroupedData:
    """Hash each row to one block in `block_column` and replicate it across all blocks of the other input.

    Block pairs are small but compute-heavy, so the partition count is set explicitly rather than by shuffle size.
    """
    block_ids = [
        (
            pmod(F.hash("id"), lit(count))
            if name == block_column
            else explode(sequence(lit(0), lit(count - 1)))
        )
        for name, count in block_counts.items()
    ]
    replicated_df = df.select(*block_ids, "id", "vector").toDF(
        *block_counts, "id", "vector"
    )
    num_partitions = min(
        math.prod(block_counts.values()),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return replicated_df.repartition(num_partitions, *block_counts).groupBy(
        *block_counts
    )


def _search_block_pair(
    queries: pa.Table, data: pa.Table, k: int, skip_own_id: bool, dtype: type
) -> pa.Table:
    match_batches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))]
    if len(queries) and len(data):
        dimension = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, data)
        )
        padded_blocks = [
            _to_padded_matrix(table, dimension, dtype) for table in (queries, data)
        ]
        score_bound = dimension * math.prod(
            np.abs(vectors.astype(np.float64)).max(initial=0)
            for _, vectors in padded_blocks
        )
        compute_dtype = (
            object
            if dtype is np.int64 and score_bound >= _MAX_EXACT_DOUBLE_INT
            else np.float64
        )
        trees = [
            CoverTree(ids, vectors.astype(compute_dtype))
            for ids, vectors in padded_blocks
        ]
        for query_ids, match_ids, scores in search(*trees, k, skip_own_id):
            scores = (
                scores.clip(_INT64_INFO.min, _INT64_INFO.max)
                if compute_dtype is object
                else scores
            )
            match_batches.append(
                _top_k_matches((query_ids, match_ids, scores.astype(dtype)), k)
            )
    return pa.table(
        list(_top_k_matches(tuple(map(np.concatenate, zip(*match_batches))), k)),
        ["query_id", "match_id", "score"],
    )


def _to_padded_matrix(
    table: pa.Table, dimension: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix of their zero-padded vectors."""
    list_array = table["vector"].combine_chunks()
    vectors = np.zeros((len(table), dimension), dtype)
    vectors[np.arange(dimension) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return table["id"].to_numpy(), vectors


def _top_k_matches(matches: Matches, k: int) -> Matches:
    query_ids, match_ids, scores = matches
    order = np.lexsort((~match_ids, scores, query_ids))
    ranks = np.searchsorted(
        query_ids[order], query_ids[order], side="right"
    ) - np.arange(len(order))
    return tuple(column[order[ranks <= k]] for column in matches)
