"""Connected components, for grouping files or dead letters that are transitively linked by shared events."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from tarnflow.operators.joins import lookup_join
from tarnflow.scratch import materialize, materialize_with_metric
from tarnflow.session import register_module_by_value

EDGES_PER_TASK = 200_000

register_module_by_value(__name__)


def group_by_shared_events(memberships: DataFrame) -> DataFrame:
    """Group the holders in (`holder`, `event_id`) rows into connected components linked by shared event ids.

    Returns one row per holder: `component`, the minimum holder in its component; `own_ids`, the number of ids for
    which it is the minimum holder, which sums to the component's distinct id count; `shared_ids`, the number of its
    ids that other holders also contain; and `most_holders`, the maximum holder count of any of its ids.

    Each holder of an id is linked only to that id's minimum holder, so k holders produce k links rather than k^2.
    """
    memberships = materialize(memberships.select("holder", "event_id").distinct())
    shared_events = (
        memberships.groupBy("event_id")
        .agg(F.min("holder").alias("hub"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    links = (
        lookup_join(memberships, shared_events, ["event_id"], "left")
        .groupBy("holder", "hub")
        .agg(count("*").alias("ids"), F.max("holders").alias("holders"))
    )
    links = materialize(links)
    has_parent = col("hub") < col("holder")
    edges = links.filter(has_parent).select(
        col("holder").alias("node"), col("hub").alias("parent")
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "holder")
    holder_stats = links.groupBy("holder").agg(
        F.sum(when(has_parent, 0).otherwise(col("ids"))).alias("own_ids"),
        F.sum(when(col("hub").isNull(), 0).otherwise(col("ids"))).alias("shared_ids"),
        coalesce(F.max("holders"), lit(1)).alias("most_holders"),
    )
    with_roots = holder_stats.join(roots, "holder", "left")
    return with_roots.withColumn("component", coalesce("parent", "holder")).drop(
        "parent"
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce (`node`, `parent`) edges to one edge from each node to its root, the minimum node in its component.

    Roots have no row of their own. Iterations alternate the large-star step of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), with a per-partition contraction that subsumes their small-star step, so a chain
    of n nodes takes about log n iterations. The first iteration distributes edges evenly. After that a node has at
    most one edge from each task, so it is safe to partition by node.
    """
    partition_cols = ["node", "parent"]
    edge_count = edges.count()
    while True:
        num_partitions = edge_count // edges_per_task + 1
        edges, edge_count = materialize_with_metric(
            _contract_edges(edges.repartition(num_partitions, *partition_cols)),
            count("*"),
        )
        if _is_star_forest(edges):
            return edges
        edges = _compress_paths(edges)
        partition_cols = ["node"]


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run in-memory union-find from `roots`, and return each node's minimum root after linking `left` to `right`."""
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compress_paths(edges: DataFrame) -> DataFrame:
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    with_grandparents = lookup_join(edges, min_parents, ["parent"], "left")
    return with_grandparents.select(
        "node", coalesce("grandparent", "parent").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars rooted at the minimum node of each local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        nodes = pc.unique(
            pa.chunked_array(table["node"].chunks + table["parent"].chunks)
        ).sort()
        left, right = (
            pc.index_in(column, value_set=nodes).to_numpy() for column in table.columns
        )
        roots = union_find(np.arange(len(nodes)), left, right)
        child_indices = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {
                "node": nodes.take(child_indices),
                "parent": nodes.take(roots[child_indices]),
            }
        )

    return edges.mapInArrow(contract_partition, edges.schema)
