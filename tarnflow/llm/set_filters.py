"""Candidate filters for an exact Jaccard similarity join. None of them produces false negatives.

Tokens are ordered by rarity, and two sets can match only if their prefixes share a token and they pass the length and
positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), and the parity
filter of Sandes et al., "Bitmap Filter" (2020). All filters use token hashes; collisions only add false positives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    least,
    lit,
    log2,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tarnflow.scratch import materialize

RARITY_BUCKETS = 2**18

# A token's sort key packs a signed frequency level (two levels per doubling of its count) above this many hash bits.
_HASH_BITS = 26
_RAREST, _COMMONEST = -32, 31
# Sets of at least these sizes need 128-bit and 256-bit parity bitmaps, respectively, to prune dissimilar pairs.
_WIDE, _WIDEST = 64, 160
_PARITY_COLUMNS = ("parity", "parity_half", "parity_low", "parity_high")


def add_rarity_sort_keys(sets: DataFrame) -> DataFrame:
    """Count the 32-bit `hashes` in a materialized DataFrame of sets and add each set's sort `keys`, rarest first.

    Counts use a fixed number of hash buckets, giving a 1 MiB lookup table that is sent to every task, so sets are
    sorted without a shuffle. Bucket collisions overestimate token frequency, which adds candidates but loses no match.
    """
    # Spark's fast aggregation map holds 2^16 groups, so each group counts four adjacent buckets.
    low_bit, high_bit = (shiftright("hash", bit).bitwiseAND(1) for bit in range(2))
    bucket_indicators = [
        low_bit.bitwiseXOR(1 - a).bitwiseAND(high_bit.bitwiseXOR(1 - b))
        for b in range(2)
        for a in range(2)
    ]
    hashes = sets.select(explode("hashes").alias("hash"))
    groups = hashes.groupBy(
        shiftright(col("hash").bitwiseAND(RARITY_BUCKETS - 1), 2)
        .cast("bigint")
        .alias("id")
    )
    counts = groups.agg(array(*map(F.sum, bucket_indicators)).alias("counts"))
    base_keys = array(
        *[
            min_sort_key_for_count(zeroifnull(get("counts", index)))
            for index in range(4)
        ]
    ).alias("graded")
    all_groups = hashes.sparkSession.range(RARITY_BUCKETS // 4).join(
        counts, "id", "left"
    )
    base_keys_by_bucket = flatten(
        sort_array(collect_list(struct("id", base_keys)))["graded"]
    )
    lookup_table = materialize(all_groups.agg(base_keys_by_bucket.alias("by_bucket")))
    # Subqueries are not allowed inside a lambda. Catalyst inlines this one because `hashes` is a materialized column.
    keys = sort_array(transform("hashes", _sort_key))
    return sets.withColumn("grades", lookup_table.scalar()).select(
        *sets.columns, keys.alias("keys")
    )


def min_sort_key_for_count(count: Column) -> Column:
    """Return the minimum sort key for a token that occurs `count` times."""
    frequency_level = least(_RAREST + floor(2 * log2(count + 1)), lit(_COMMONEST))
    return shiftleft(frequency_level.cast("int"), _HASH_BITS)


def truncate_hash(hashed: Column) -> Column:
    """Truncate a 32-bit hash to the high bits that fit in a sort key."""
    return shiftrightunsigned(hashed, 32 - _HASH_BITS)


class JaccardFilters:
    """Filters for a given Jaccard threshold. Integer arithmetic ensures that pairs exactly at the threshold match."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._shared, self._of = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def postings(self, sets: DataFrame) -> DataFrame:
        """Explode each `set_no` and its sorted `keys` into one posting per prefix `token` and `size_class`.

        `largest` is the maximum size of a matching set, assuming the two share no rarer token. At the first token this
        bound is the length filter, and the positional filter tightens it at each later token. A pair's size class is
        the integer log2 of its combined size, so sets of very different sizes are never compared.
        """
        size = col("size")
        min_match_size = size - _integer_divide(
            size * (self._of - self._shared), self._of
        )
        signatures = sets.withColumn("size", F.size("keys").cast("bigint")).select(
            "set_no",
            size,
            _size_class(size + min_match_size).alias("lowest_class"),
            F.slice("keys", 1, (size - min_match_size + 1).cast("int")).alias("prefix"),
            _parity_bitmap(col("keys")).alias("parity"),
            when(
                size >= _WIDE, _parity_bitmap(_filter_keys_by_mask(mask=64, bits=64))
            ).alias("parity_half"),
            when(
                size >= _WIDEST,
                _parity_bitmap(_filter_keys_by_mask(mask=192, bits=128)),
            ).alias("parity_low"),
            when(
                size >= _WIDEST,
                _parity_bitmap(_filter_keys_by_mask(mask=192, bits=192)),
            ).alias("parity_high"),
        )
        max_size_sum = _integer_divide(
            (size - col("position")) * (self._of + self._shared), self._shared
        )
        return signatures.select(
            "*", posexplode_outer("prefix").alias("position", "token")
        ).select(
            "token",
            explode(sequence("lowest_class", _size_class(max_size_sum))).alias(
                "size_class"
            ),
            "set_no",
            size,
            (max_size_sum - size).alias("largest"),
            *_PARITY_COLUMNS,
        )

    def may_match(self) -> Column:
        """Return whether the postings aliased `a` and `b` pass the length, positional and parity filters."""
        full_xor, half_xor, low_xor, high_xor = (
            col(f"a.{name}").bitwiseXOR(col(f"b.{name}")) for name in _PARITY_COLUMNS
        )
        other_half_xor = full_xor.bitwiseXOR(half_xor)
        hamming_distance = coalesce(
            _bits(
                low_xor,
                other_half_xor.bitwiseXOR(low_xor),
                high_xor,
                half_xor.bitwiseXOR(high_xor),
            ),
            _bits(half_xor, other_half_xor),
            _bits(full_xor),
        )
        # Checking both bounds with one sign test avoids an unpredictable branch in the innermost loop.
        sizes_in_bounds = (col("a.largest") - col("b.size")).bitwiseOR(
            col("b.largest") - col("a.size")
        ) >= 0
        return sizes_in_bounds & self._within_threshold(
            hamming_distance, col("a.size") + col("b.size")
        )

    def matches(self, tokens: str, other_tokens: str) -> Column:
        """Return whether two arrays of distinct tokens have a Jaccard similarity of at least the threshold."""
        size_sum = F.size(tokens).cast("bigint") + F.size(other_tokens)
        return self._within_threshold(
            size_sum - 2 * F.size(array_intersect(tokens, other_tokens)), size_sum
        )

    def _within_threshold(self, hamming_distance: Column, size_sum: Column) -> Column:
        return (self._of + self._shared) * hamming_distance.cast("bigint") <= (
            self._of - self._shared
        ) * size_sum


def _sort_key(hashed: Column) -> Column:
    base_key = coalesce(get("grades", hashed.bitwiseAND(RARITY_BUCKETS - 1)), lit(0))
    return base_key.bitwiseOR(truncate_hash(hashed))


def _size_class(size_sum: Column) -> Column:
    return log2(size_sum).cast("int")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _parity_bitmap(keys: Column) -> Column:
    """Toggle one of 64 bits per key. Bitmap Hamming distance is a lower bound on the number of differing tokens."""
    zero = lit(0).cast("bigint")
    one = lit(1).cast("bigint")
    return aggregate(
        keys,
        zero,
        lambda bits, key: bits.bitwiseXOR(call_function("shiftleft", one, key)),
    )


def _filter_keys_by_mask(mask: int, bits: int) -> Column:
    return F.filter("keys", lambda key: key.bitwiseAND(mask) == bits)


def _bits(*bitmaps: Column) -> Column:
    return sum(map(bit_count, bitmaps[1:]), bit_count(bitmaps[0]))
