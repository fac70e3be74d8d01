"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document containing the
window must contain all of its shingles, so only the rarest one is needed as the join key. That shingle's offset in the
window gives a candidate start position, and the document is compared with the full window only at that position.

The search scans the texts once and never shuffles them: each candidate shingle carries only a few words of
surrounding context.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tarnflow.llm.frames import pack_rows, unpack_rows
from tarnflow.llm.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    ascii_lower,
    word_count,
    words,
)
from tarnflow.operators.documents import with_pushdown_barrier
from tarnflow.operators.joins import Lookup, lookup_join, apply_bloom_filter
from tarnflow.scratch import materialize, materialize_with_metric

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words`, sorted `hit_words` (zero-based positions), sorted matching `item_ids` and a `contaminated` flag.

    `benchmark` must have `item_id` and `text`. A window is `window_words` consecutive words of an item, or the whole
    item if it is shorter. A word is a hit if any window match covers it. ASCII case and punctuation are ignored.

    Texts that are null or have no words never match, on either side. Duplicate items count once, and an item with a
    null ID produces hits but is omitted from `item_ids`. Each document row is evaluated on its own text and keeps its
    columns, except those overwritten by the added ones. An empty benchmark flags nothing, and empty input produces
    empty output.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    matches = materialize(
        _find_window_matches(docs, windows, window_words, text_column)
    )
    spans = collect_set(struct("start", "length"))
    positions = transform(
        spans, lambda span: sequence(span["start"], span["start"] + span["length"] - 1)
    )
    hit_words = matches.groupBy("digest").agg(
        sort_array(array_distinct(flatten(positions))).alias("hit_words")
    )
    matched_items = lookup_join(
        matches.select("digest", "phrase").distinct(), windows, ["phrase"]
    )
    item_ids = matched_items.groupBy("digest").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    text = col(text_column)
    packed = pack_rows(
        docs, digest=_digest(text), n_words=word_count(text, ALPHANUMERIC_TOKEN_PATTERN)
    )
    return unpack_rows(
        lookup_join(packed, hit_words.join(item_ids, "digest"), ["digest"], "left"),
        n_words=col("n_words"),
        hit_words=coalesce("hit_words", array()),
        item_ids=coalesce("item_ids", array()),
        contaminated=col("hit_words").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `mark_contaminated` would flag and return the rest unchanged."""
    matches = _find_window_matches(
        docs,
        _build_benchmark_windows(benchmark, window_words),
        window_words,
        text_column,
    )
    contaminated = matches.select("digest").distinct()
    return unpack_rows(
        lookup_join(
            pack_rows(docs, digest=_digest(col(text_column))),
            contaminated,
            ["digest"],
            "left_anti",
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct `item_id` and window, with the window's text as `phrase`."""
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        size("words") > 0
    )
    ngrams = _explode_ngrams(
        items.withColumn("width", least(size("words"), lit(window_words)))
    )
    return materialize(
        ngrams.select("item_id", _join_words(col("run")).alias("phrase")).distinct()
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, window_words: int, text_column: str
) -> DataFrame:
    """Return one row per window match, with the document's `digest` and the window's `start`, `length` and `phrase`."""
    phrase_lookup = Lookup(windows.select("phrase").distinct())
    tokenized = phrase_lookup.rows.withColumn("words", split("phrase", " ")).withColumn(
        "length", size("words")
    )
    width = least("length", lit(SHINGLE_WORDS))
    ngrams = _explode_ngrams(tokenized.withColumn("width", width))
    shingles = ngrams.select(
        "phrase",
        "length",
        col("place").alias("offset"),
        xxhash64("run").alias("shingle"),
    )
    shingles, widths = materialize_with_metric(shingles, collect_set(width))

    texts = docs.select(col(text_column).alias("text"))
    occurrences = materialize(
        _find_shingle_candidates(texts, shingles, sorted(widths or [1]), window_words)
    )
    prefix_matches = lookup_join(
        occurrences, _select_rarest_shingles(shingles, occurrences), ["shingle"]
    )
    start = col("place") - col("offset")
    length = col("length")
    in_bounds = prefix_matches.filter((start >= 0) & (start + length <= col("n_words")))
    phrase = _join_words(
        F.slice(split("context", " "), start - col("context_start") + 1, length)
    )
    candidates = with_pushdown_barrier(in_bounds, phrase=phrase).select(
        "digest", start.alias("start"), length, "phrase"
    )
    return phrase_lookup.join(candidates, ["phrase"], "left_semi")


def _find_shingle_candidates(
    texts: DataFrame, shingles: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return the position (`place`) of each candidate shingle match, with enough `context` for any enclosing window.

    Widths below `SHINGLE_WORDS` handle items shorter than a shingle, where the shingle is the entire window.
    """
    tokenized = texts.select(
        _digest(col("text")).alias("digest"), _words("text").alias("words")
    )
    ngrams = _explode_ngrams(
        tokenized.withColumn("width", explode(lit(widths)))
    ).withColumn("shingle", xxhash64("run"))
    margin = when(
        col("width") == SHINGLE_WORDS, window_words - SHINGLE_WORDS
    ).otherwise(0)
    start = greatest(col("place") - margin, lit(0))
    end = col("place") + col("width") + margin
    # The Bloom filter and the explode run in the same codegen loop, so the words array is not copied per shingle.
    return apply_bloom_filter(ngrams, shingles, ["shingle"]).select(
        "digest",
        "place",
        "shingle",
        size("words").alias("n_words"),
        start.alias("context_start"),
        _join_words(F.slice("words", start + 1, end - start)).alias("context"),
    )


def _select_rarest_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each window's rarest `shingle`, its `offset` and the window `length`, if that shingle is in the corpus."""
    frequencies = lookup_join(
        shingles, occurrences.groupBy("shingle").count(), ["shingle"], "left"
    )
    rarest = frequencies.groupBy("phrase", "length").agg(
        F.min(struct("count", "shingle", "offset")).alias("rarest")
    )
    matched = rarest.filter(col("rarest.count").isNotNull())
    return matched.select("rarest.shingle", "rarest.offset", "length").distinct()


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per n-gram (`run`) of length `width`, with its start position (`place`).

    Unlike a higher-order function, this supports code generation.
    """
    last_start = size("words") - col("width")
    with_positions = df.withColumn(
        "place", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return with_positions.withColumn(
        "run", F.slice("words", col("place") + 1, col("width"))
    )


def _words(text_column: str) -> Column:
    return words(ascii_lower(col(text_column)), ALPHANUMERIC_TOKEN_PATTERN)


def _join_words(tokens: Column) -> Column:
    return array_join(tokens, " ")


def _digest(text: Column) -> Column:
    """Compute the content hash that keys matches, so duplicate texts share results and IDs need not be unique."""
    return unhex(sha2(text, 256))
