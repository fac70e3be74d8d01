"""An exact Jaccard self-join that finds texts with an earlier match, without enumerating all matching pairs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from tarnflow.llm.set_filters import (
    JaccardFilters,
    min_sort_key_for_count,
    truncate_hash,
    add_rarity_sort_keys,
)
from tarnflow.operators.documents import with_pushdown_barrier
from tarnflow.operators.joins import Lookup, lookup_join, salted_join
from tarnflow.scratch import materialize

BLOCK_POSTINGS = 50_000
SETS_PER_SLICE = 16

_JOIN_KEY = ["token", "size_class"]
_DIGEST_COLUMNS = ["digest", "second_digest"]


class SetSimilarityJoin:
    """Find texts whose token set has a Jaccard similarity of at least `threshold` with that of an earlier text.

    `texts` has an ordering key `place` and a `text` with at least one token; rows with the same `place` count once.
    `tokens` returns a text's distinct tokens. The constructor scans the texts once, identifying exact duplicates
    (`copies`) by 128-bit digest and pruning most other rows. Only the texts of the remaining near-duplicate candidates
    (`suspects`) are needed again, by `near_copies`.
    """

    def __init__(
        self,
        texts: DataFrame,
        tokens: Callable[[str], Column],
        threshold: float,
        block_postings: int = BLOCK_POSTINGS,
    ) -> None:
        self._filters = JaccardFilters(threshold)
        self._tokens = tokens
        self._block = block_postings
        sets = materialize(
            texts.select(
                monotonically_increasing_id().alias("set_no"),
                "place",
                *[
                    xxhash64(lit(seed), "text").alias(name)
                    for seed, name in enumerate(_DIGEST_COLUMNS)
                ],
                transform(tokens("text"), lambda token: F.hash(token)).alias("hashes"),
            )
        )
        duplicates = materialize(_find_exact_duplicates(sets))
        self.copies = duplicates.filter("is_later").select("place")

        distinct_sets = lookup_join(
            sets, duplicates.select("set_no"), ["set_no"], "left_anti"
        )
        candidate_postings = self._with_any_partner(
            self._filters.postings(add_rarity_sort_keys(distinct_sets))
        )
        postings = collect_list(
            struct(*candidate_postings.drop("set_no").columns)
        ).alias("postings")
        postings_by_set = materialize(
            candidate_postings.groupBy("set_no").agg(postings)
        )
        positions = lookup_join(
            sets.select("set_no", "place"),
            postings_by_set.select("set_no"),
            ["set_no"],
            "left_semi",
        )
        self.suspects = materialize(
            positions.join(postings_by_set, "set_no").drop("set_no")
        )

    def near_copies(self, texts: DataFrame) -> DataFrame:
        """Return the `place` of each candidate with a verified earlier match, given one `text` per candidate `place`.

        A set stops probing at its first match. It is first compared with the earliest set that has the same rarest
        candidate token, so n near duplicates cost about n comparisons. It is then joined with all sets indexed under
        its prefix tokens. Hot keys, which many sets probe, are processed in slices of increasing size.
        """
        texts = materialize(texts)
        rarest_tokens = self.suspects.select(
            "place", array_min("postings.token").alias("lead")
        )
        initial_pairs = lookup_join(
            rarest_tokens,
            rarest_tokens.groupBy("lead").agg(F.min("place").alias("earlier")),
            ["lead"],
        )
        matched = Lookup(
            self._verified(
                materialize(
                    initial_pairs.filter(col("earlier") < col("place")).drop("lead")
                ),
                texts,
            )
        )

        probe_df = index_df = self.suspects.select("place", inline("postings"))
        slice_size = SETS_PER_SLICE
        while True:
            probe_df = matched.join(probe_df, ["place"], "left_anti")
            hot_keys = self._busy_keys(probe_df, index_df, slice_size)
            probe_df, index_df = (
                hot_keys.join(df, _JOIN_KEY, "left") for df in (probe_df, index_df)
            )
            in_slice = (
                pmod(F.hash("place", lit(slice_size)), coalesce("slices", lit(1))) == 0
            )
            pairs = materialize(self._candidates(probe_df, index_df.filter(in_slice)))
            matched = Lookup(
                matched.rows.union(self._verified(pairs, texts)).distinct()
            )
            if hot_keys.rows.filter(col("slices") > 1).isEmpty():
                return matched.rows
            remaining = (probe_df.filter(col("slices") > 1), index_df.filter(~in_slice))
            probe_df, index_df = (
                materialize(df.drop("slices", "rows", "columns")) for df in remaining
            )
            slice_size *= SETS_PER_SLICE

    def _with_any_partner(self, postings: DataFrame) -> DataFrame:
        """Keep postings that pass the filters with any other set. The semi join short-circuits and emits no pairs.

        Tokens that may have more postings than fit in a block are deferred to `near_copies`. Their postings all pass,
        and their hash bits are temporarily XOR-salted to avoid skew in this join.
        """
        hot_token_cutoff = min_sort_key_for_count(lit(self._block))
        token = col("token")
        xor_salted_token = when(
            token >= hot_token_cutoff, token.bitwiseXOR(truncate_hash(F.hash("set_no")))
        ).otherwise(token)
        # Pack the join key into one column, since Spark only uses radix sort on a single key.
        keyed_postings = postings.withColumn(
            "key", xor_salted_token.cast("bigint") * 256 + col("size_class")
        ).drop(*_JOIN_KEY)
        is_different_set = col("a.set_no") != col("b.set_no")
        is_candidate = self._filters.may_match() & is_different_set | (
            shiftright("a.key", 8) >= hot_token_cutoff
        )
        same_key = col("a.key") == col("b.key")
        candidate_postings = keyed_postings.alias("a").join(
            keyed_postings.alias("b").hint("merge"),
            same_key & is_candidate,
            "left_semi",
        )
        key_columns = {
            "token": shiftright("key", 8).cast("int"),
            "size_class": col("key").bitwiseAND(255),
        }
        return (
            candidate_postings.withColumns(key_columns)
            .withColumn("token", xor_salted_token)
            .drop("key")
        )

    def _busy_keys(
        self, probe_df: DataFrame, index_df: DataFrame, slice_size: int
    ) -> Lookup:
        """Find hot keys that need multiple index `slices` or a `rows` by `columns` grid of block-sized tiles."""
        tagged_keys = probe_df.select(*_JOIN_KEY, lit(True).alias("searches")).union(
            index_df.select(*_JOIN_KEY, lit(False))
        )
        probe_count = count_if("searches")
        index_count = count_if(~col("searches"))
        num_slices = when(
            (probe_count > slice_size) & (index_count > slice_size),
            ceil(index_count / slice_size),
        ).otherwise(1)
        tile_counts = [
            floor(count / self._block) + 1
            for count in (probe_count, index_count / num_slices)
        ]
        split_counts = (
            tagged_keys.groupBy(*_JOIN_KEY)
            .agg(num_slices, *tile_counts)
            .toDF(*_JOIN_KEY, "slices", "rows", "columns")
        )
        return Lookup(split_counts.filter(greatest("slices", "rows", "columns") > 1))

    def _candidates(self, probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Return the distinct (`place`, `earlier`) candidate pairs that pass the filters."""

        def assign_tiles(
            postings: DataFrame, salt_column: str, replica_column: str
        ) -> DataFrame:
            salted_df = postings.fillna(1, [salt_column, replica_column]).withColumn(
                salt_column, pmod(xxhash64("place"), col(salt_column))
            )
            return salted_df.withColumn(
                replica_column, explode(sequence(lit(0), col(replica_column) - 1))
            )

        a = assign_tiles(probe_df, "rows", "columns").alias("a")
        b = assign_tiles(index_df, "columns", "rows").alias("b")
        pairs = a.join(b.hint("merge"), [*_JOIN_KEY, "rows", "columns"])
        candidates = pairs.filter(
            self._filters.may_match() & (col("b.place") < col("a.place"))
        )
        return candidates.select("a.place", col("b.place").alias("earlier")).distinct()

    def _verified(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        with_earlier_text = salted_join(
            pairs,
            texts.select("place", "text").toDF("earlier", "earlier_text"),
            ["earlier"],
        )
        text_pairs = with_earlier_text.join(texts.hint("merge"), "place")
        set_pairs = with_pushdown_barrier(
            text_pairs,
            tokens=self._tokens("text"),
            earlier_tokens=self._tokens("earlier_text"),
        )
        return set_pairs.filter(
            self._filters.matches("tokens", "earlier_tokens")
        ).select("place")


def _find_exact_duplicates(sets: DataFrame) -> DataFrame:
    """Return all but the first set per text. `is_later` is false for duplicates that share the first set's `place`."""
    duplicate_digests = (
        sets.groupBy("digest").count().filter(col("count") > 1).drop("count")
    )
    candidates = materialize(
        lookup_join(sets.drop("hashes"), duplicate_digests, ["digest"], "left_semi")
    )
    first_occurrences = candidates.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(struct("place", "set_no")).alias("first")
    )
    duplicates = lookup_join(candidates, first_occurrences, _DIGEST_COLUMNS).filter(
        col("set_no") != col("first.set_no")
    )
    return duplicates.select(
        "set_no", "place", (col("place") > col("first.place")).alias("is_later")
    )
