"""Mix sources to target weights using hash-based sampling.

Each source is repeated for as many full epochs as fit its target, and the remainder is sampled by a threshold on
document hashes. Thresholds come from histograms of token counts per hash bucket, refining only the boundary bucket.
Documents are never sorted, and the mix for a smaller budget is always a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tarnflow.functions.numbers import total, sum_if
from tarnflow.llm.addresses import HASH_BITS, ROOT_BUCKET, address, prefix
from tarnflow.llm.frames import pack_rows, unpack_rows
from tarnflow.operators.joins import Lookup, lookup_join
from tarnflow.operators.ordered import with_row_number
from tarnflow.scratch import materialize, materialize_with_metric

BITS_PER_PASS = 10


class CorpusMixer:
    """Computes corpus token counts once and reuses them for any number of mixes.

    `size` is a row's token count; null or negative values count as 0. A null source is treated as a regular source.
    Every row is counted, and rows with the same source and id, including null ids, are sampled equally often. Results
    are deterministic for the same rows and seed, regardless of partitioning. Empty input returns no rows.

    `sized` holds each row's id, source and `size`, `sources` holds `source` and `source_size`, and `tokens` is the
    total token count.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column,
        id_column: str = "doc_id",
        source_column: str = "source",
        seed: int = 0,
    ) -> None:
        self._keys = {
            "stratum": _stratum_key(source_column),
            "address": address(col(id_column), seed + 1),
        }
        token_count = greatest(size.cast("bigint"), lit(0))
        self.sized = materialize(
            docs.select(id_column, source_column, token_count.alias("size"))
        )
        sources = (
            self.sized.groupBy(source_column)
            .agg(F.sum("size"))
            .toDF("source", "source_size")
        )
        self.sources, self.tokens = materialize_with_metric(
            sources, F.sum("source_size")
        )

    def thresholds(
        self, weights: DataFrame, budgets: Sequence[float], max_repeats: float = 1
    ) -> DataFrame:
        """Compute the token `target`, full `epochs` and hash `threshold` for each token `budget` and source.

        `weights` has `source` and `weight` columns. Weights of duplicate sources are summed, and sources without a
        positive weight get no tokens. Each budget is allocated in proportion to weight. Targets are capped at
        `max_repeats` times the source size; the excess is redistributed, or left unused once all sources are capped.
        Documents are never split, so a source deviates from its target by at most half the boundary document's size.
        """
        source_weights = weights.groupBy(_stratum_key("source").alias("stratum")).agg(
            F.sum("weight").alias("weight")
        )
        sources = self.sources.withColumn("stratum", _stratum_key("source")).join(
            source_weights, "stratum", "left"
        )
        limits = {
            "weight": greatest("weight", lit(0.0)),
            "cap": col("source_size") * float(max_repeats),
        }
        sources = materialize(sources.withColumns(limits))
        budget_rates = [
            struct(lit(float(budget)), lit(_solve_tokens_per_weight(sources, budget)))
            for budget in set(budgets)
        ]
        target_tokens = F.round("target").cast("bigint")
        source_size = greatest("source_size", lit(1))
        allocations = (
            sources.select("*", inline(array(*budget_rates)).alias("budget", "level"))
            .withColumn("target", least("cap", col("level") * col("weight")))
            .select("stratum", "budget", "source_size", "target")
            .withColumns(
                {
                    "epochs": call_function("div", target_tokens, source_size),
                    "missing": target_tokens % source_size,
                    "bucket": lit(ROOT_BUCKET),
                }
            )
        )
        documents = pack_rows(self.sized, **self._keys, size=col("size")).drop("row")
        return _find_sampling_thresholds(allocations, documents).drop(
            "missing", "bucket"
        )

    def with_copies(self, docs: DataFrame, thresholds: DataFrame) -> DataFrame:
        """Return each row once per budget, adding `budget`, `source_size`, `target` and its `copies` in the mix.

        Existing columns with these names are overwritten. `docs` needs only the id and source columns.
        """
        joined = lookup_join(pack_rows(docs, **self._keys), thresholds, ["stratum"])
        return unpack_rows(
            joined,
            **{name: col(name) for name in ("budget", "source_size", "target")},
            copies=_copy_count()
        )

    def take(self, docs: DataFrame, thresholds: DataFrame) -> DataFrame:
        """Build the mix for a single budget's thresholds, emitting each row unchanged once per sampled copy."""
        joined = lookup_join(pack_rows(docs, **self._keys), thresholds, ["stratum"])
        return unpack_rows(
            joined.select("row", explode(array_repeat(lit(0), _copy_count())))
        )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted in code point order with nulls last."""
    source_names = sources.select("source", lit(True).alias("listed"))
    numbered = with_row_number(source_names, ["listed"], [asc_nulls_last("source")])
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("row_no") - 1) % len(weights)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def _solve_tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for tokens per unit of weight by water-filling.

    Each iteration fixes the sources that have reached their cap and redistributes the remaining budget.
    """
    rate = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * rate
        capped_tokens, uncapped_weight = sources.agg(
            sum_if(is_capped, col("cap")), sum_if(~is_capped, col("weight"))
        ).first()
        if not uncapped_weight or (budget - capped_tokens) / uncapped_weight <= rate:
            return rate
        rate = (budget - capped_tokens) / uncapped_weight


def _find_sampling_thresholds(
    allocations: DataFrame, documents: DataFrame
) -> DataFrame:
    """Refine each allocation's boundary bucket until it holds a single hash, which is either included or excluded."""
    resolved = [allocations.filter(col("missing") == 0).withColumn("threshold", lit(0))]
    allocations = allocations.filter(col("missing") > 0)
    for depth in range(0, HASH_BITS, BITS_PER_PASS):
        boundary_buckets = Lookup(allocations.select("stratum", "bucket"))
        if boundary_buckets.is_empty():
            break
        bucketed = documents.withColumn("bucket", prefix("address", depth))
        boundary_docs = boundary_buckets.join(
            bucketed, ["stratum", "bucket"], "left_semi"
        )
        documents = materialize(boundary_docs) if depth else boundary_docs
        refined = materialize(
            _refine_thresholds(allocations, documents, depth + BITS_PER_PASS)
        )
        resolved.append(refined.filter(col("threshold").isNotNull()))
        allocations = refined.filter(col("threshold").isNull()).drop("threshold")
    return reduce(DataFrame.unionByName, resolved)


def _refine_thresholds(
    allocations: DataFrame, documents: DataFrame, depth: int
) -> DataFrame:
    histogram = documents.groupBy(
        "stratum", "bucket", prefix("address", depth).alias("part")
    ).agg(
        total("size").alias("tokens"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("stratum", "bucket").orderBy("part")
    ) - col("tokens")
    sub_buckets = histogram.withColumn("earlier", preceding_tokens).join(
        allocations, ["stratum", "bucket"]
    )
    candidates = sub_buckets.withColumns(
        {"missing": col("missing") - col("earlier"), "bucket": col("part")}
    )
    nearest_threshold = col("lowest") + (2 * col("missing") >= col("tokens")).cast(
        "bigint"
    )
    threshold = when(
        (col("lowest") == col("highest")) | (col("missing") == 0), nearest_threshold
    )
    boundary_buckets = candidates.filter(col("missing").between(0, col("tokens") - 1))
    return boundary_buckets.select(*allocations.columns, threshold.alias("threshold"))


def _stratum_key(source_column: str) -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return struct(col(source_column).cast("string").alias("source"))


def _copy_count() -> Column:
    return (col("epochs") + (col("address") < col("threshold")).cast("int")).cast("int")
