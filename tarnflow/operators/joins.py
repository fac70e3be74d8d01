"""Joins and splits that handle any input size and key skew.

They collect statistics to choose a strategy, so unlike lazy transformations they trigger a Spark job when called.
"""

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    to_json,
    xxhash64,
    zeroifnull,
)

from tarnflow.functions.numbers import salt_hash
from tarnflow.scratch import materialize_with_metric

BROADCAST_LIMIT_SETTING = "spark.tarnflow.broadcastLimitBytes"
GROUP_LIMIT_SETTING = "spark.tarnflow.groupLimitRows"
DEFAULT_LIMITS = {
    BROADCAST_LIMIT_SETTING: 64 * 1024 * 1024,
    GROUP_LIMIT_SETTING: 50_000,
}
MAX_HOT_KEYS = 1000
SIEVE_WORD_BITS = 21


class Lookup:
    """A materialized lookup table with a size estimate that each join uses to decide whether to broadcast it."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows, self.size_bytes = materialize_with_metric(
            rows, F.sum(_estimate_row_bytes(rows))
        )

    def is_empty(self) -> bool:
        """Check whether the lookup is empty without triggering a Spark job."""
        return self.size_bytes == 0

    def reduced(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a lookup with a subset of the rows or columns, reusing the size estimate as an upper bound."""
        subset = copy(self)
        subset.rows = transform(self.rows)
        return subset

    def join(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` to the lookup on `keys`. `how` is inner, left, left_semi or left_anti.

        The lookup is broadcast if it is under `spark.tarnflow.broadcastLimitBytes` and shuffled otherwise.
        For inner and left_semi joins, `apply_bloom_filter` prefilters unmatched facts before the shuffle.
        """
        if self.size_bytes < _get_limit(facts, BROADCAST_LIMIT_SETTING):
            return facts.join(broadcast(self.rows), list(keys), how)
        if how in ("inner", "left_semi"):
            facts = apply_bloom_filter(facts, self.rows, keys)
        return salted_join(facts, self.rows, keys, how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to a single-use `Lookup`."""
    return Lookup(lookup).join(facts, keys, how)


def apply_bloom_filter(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep facts whose key is in the lookup, plus some false positives, without shuffling them or triggering a job.

    The Bloom filter has at most 2^21 64-bit words, which bounds the broadcast size regardless of the key count.
    The false positive rate is about 1% at ten million keys and rises beyond that.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - SIEVE_WORD_BITS)
    mask = (
        _bit_mask(key_hash, 0)
        .bitwiseOR(_bit_mask(key_hash, 6))
        .bitwiseOR(_bit_mask(key_hash, 12))
    )
    bloom_df = (
        _align_key_types(facts, lookup, keys)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    # Avoid a semi join: Catalyst would push it below the projection of an expensive key and recompute that key.
    return facts.join(broadcast(bloom_df), might_contain).drop("_word", "_bits")


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its row count and replicates its lookup rows.

    Any key outside the top 1,000 has less than 0.1% of the fact rows, so no task is overloaded. Hot keys are
    identified by hash, which handles null keys and limits the broadcast to 1,000 pairs of numbers.
    """
    hot_key_counts, hot_row_count = materialize_with_metric(
        _find_large_groups(facts, keys).orderBy(desc("count")).limit(MAX_HOT_KEYS),
        F.sum("count"),
    )
    if not hot_row_count:
        return facts.join(lookup.hint("merge"), list(keys), how)
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = broadcast(
        hot_key_counts.select(
            "_group", ceil(col("count") / hot_row_count * num_partitions)
        ).toDF("_hot", "_parts")
    )

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return rows.join(hot_keys_df, xxhash64(*keys) == col("_hot"), "left").select(
            *rows.columns, salt.alias("_salt")
        )

    num_salts = coalesce("_parts", lit(1))
    hashable_columns = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_facts = with_salt(facts, pmod(salt_hash(*hashable_columns), num_salts))
    replicated_lookup = with_salt(
        _align_key_types(facts, lookup, keys), explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small groups that fit in one task and large groups (None if there are no large groups).

    The threshold is `spark.tarnflow.groupLimitRows`.
    """
    large_groups = Lookup(_find_large_groups(rows, keys).select("_group"))
    if large_groups.is_empty():
        return rows, None
    hashed_df = rows.select("*", _group(keys))
    small_df, large_df = (
        large_groups.join(hashed_df, ["_group"], how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return small_df, large_df


def _align_key_types(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the lookup's join keys to their types in `facts`, since hashes depend on the data type."""
    return lookup.withColumns(
        {key: col(key).cast(facts.schema[key].dataType) for key in keys}
    )


def _bit_mask(key_hash: Column, shift: int) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the six hash bits starting at `shift`."""
    return call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
    )


def _find_large_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(_group(keys))
        .count()
        .filter(col("count") > _get_limit(rows, GROUP_LIMIT_SETTING))
    )


def _group(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("_group")


def _get_limit(rows: DataFrame, setting: str) -> int:
    return int(rows.sparkSession.conf.get(setting, str(DEFAULT_LIMITS[setting])))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate row size as 8 bytes per value plus string and binary lengths and twice the JSON size of nested values."""
    size = lit(8 * (len(rows.columns) + 1)).cast("bigint")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            size += zeroifnull(octet_length(name))
        elif dtype.startswith(("array", "struct", "map")):
            size += zeroifnull(octet_length(to_json(name))) * 2
    return size
