"""Language identification with span-level labels for mixed-language text.

Each word's candidate languages are restricted to those that use its script and scored with character n-grams.
Viterbi decoding with a language-switch penalty then converts the word scores into spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tarnflow.llm.frames import pack_rows, unpack_rows
from tarnflow.llm.scripts import (
    NGRAM_HASH_BITS,
    NGRAM_HASH_MULTIPLIERS,
    NUM_SCRIPTS,
    Alphabet,
    TokenizedChunk,
)
from tarnflow.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
TRAINING_ROWS = 10_000
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.5

# Fixed-point units per nat. Scores are integers so that sums do not depend on how texts are batched.
_WEIGHT_SCALE = 256
# Maximum penalty, in nats, that one word can give a language, so that a name or loanword does not start a new span.
_WORD_LIMIT = 8
# Smoothing weight of the pooled n-gram frequencies, and the minimum fraction of a language's words a script must cover.
_SMOOTHING = 0.02
_SCRIPT_SHARE = 0.02
_NUM_BUCKETS = 1 << NGRAM_HASH_BITS
_NUM_FEATURES = _NUM_BUCKETS + NUM_SCRIPTS
# Approximate batch size limits: bytes when reading texts, and bytes times languages when decoding them.
_BATCH_BYTES = 1 << 20
_BATCH_CELLS = 1 << 24

_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram bucket weights and script usage flags. Takes 256 KiB per language."""

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray
    alphabet: Alphabet

    def label(self, texts: list[str], switch_penalty: float) -> pa.StructArray:
        """Predict the language, score and spans of each text."""
        penalty = round(switch_penalty * _WEIGHT_SCALE)
        scored_chunks = [
            self._score(chunk, penalty)
            for chunk in self.alphabet.words(" ".join(texts) + " ")
        ]
        start, end, known_script, scores = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*scored_chunks)
        )
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        text_idx, span_start, span_end, lang_idx = viterbi_decode(
            scores, np.diff(np.searchsorted(start, offsets)), penalty
        ).T

        span_scores = (
            np.add.reduceat(scores, span_start, axis=1, dtype=np.int64) / _WEIGHT_SCALE
        )
        odds = np.exp(span_scores - span_scores.max(axis=0))
        confidence = odds[lang_idx, np.arange(len(span_start))] / odds.sum(axis=0)
        weighted_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_counts,
            (text_idx, lang_idx),
            confidence * np.add.reduceat((end - start) * known_script, span_start),
        )
        letter_counts = np.bincount(
            text_idx, np.add.reduceat(end - start, span_start), len(texts)
        )

        lang_names = pa.array([*self.languages, UNDETERMINED])
        bounds = [
            (bound - offsets[text_idx]).astype(np.int32)
            for bound in (start[span_start], end[span_end - 1])
        ]
        spans = pa.StructArray.from_arrays(
            [*bounds, lang_names.take(lang_idx)], ["start", "end", "lang"]
        )
        predictions = {
            "lang": lang_names.take(
                np.where(
                    letter_counts > 0,
                    weighted_counts.argmax(axis=1),
                    len(self.languages),
                )
            ),
            "score": weighted_counts.max(axis=1) / np.maximum(letter_counts, 1),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(text_idx, np.arange(len(texts) + 1)), spans
            ),
        }
        return pa.StructArray.from_arrays(predictions.values(), list(predictions))

    def _score(self, chunk: TokenizedChunk, penalty: int) -> tuple[np.ndarray, ...]:
        """Return each word's start and end offsets, whether any language uses its script, and per-language scores."""
        candidates = self.written_in.take(chunk.script, axis=1)
        raw_scores = np.full(candidates.shape, -(1 << 60))
        for lang_idx in np.flatnonzero(candidates.any(axis=1)):
            prefix_sums = (
                self.weights[lang_idx]
                .take(chunk.grams)
                .sum(axis=0, dtype=np.int16)
                .cumsum()
            )
            word_scores = prefix_sums[chunk.gram_end - 1] - prefix_sums[chunk.start - 1]
            np.copyto(raw_scores[lang_idx], word_scores, where=candidates[lang_idx])
        limit = _WORD_LIMIT * _WEIGHT_SCALE
        known_script = candidates.any(axis=0)
        # A script mismatch must cost more than switching language for one word and switching back.
        mismatch_score = -(2 * penalty + limit + 1) * known_script
        scores = np.where(
            candidates,
            np.maximum(raw_scores - raw_scores.max(axis=0), -limit),
            mismatch_score,
        ).astype(np.int32)
        return (
            chunk.start + chunk.offset,
            chunk.end + chunk.offset,
            known_script,
            scores,
        )


def train_language_model(
    labeled_df: DataFrame,
    rows_per_language: int = TRAINING_ROWS,
    max_languages: int | None = None,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train a model using only the given texts and labels. Rows with a null label or text contribute no features.

    Each label is trained on about `rows_per_language` rows, sampled by text hash. Model size grows with the number
    of labels, so set `max_languages` to raise a ValueError when that limit is exceeded.
    If there are no labeled rows, the model predicts `und`.
    """
    text, lang = (col(name).cast("string") for name in (text_column, lang_column))
    examples = labeled_df.select(text.alias("text"), lang.alias("lang")).filter(
        col("lang").isNotNull()
    )
    labels = examples.groupBy("lang").count()
    label_counts = dict(
        sorted(
            labels.collect()
            if max_languages is None
            else labels.take(max_languages + 1)
        )
    )
    if max_languages is not None and len(label_counts) > max_languages:
        raise ValueError(
            f"Column {lang_column} has more than max_languages={max_languages} labels."
        )
    languages = list(label_counts) or [UNDETERMINED]
    alphabet = Alphabet()
    counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    if label_counts:
        indexed = examples.withColumn(
            "language", (array_position(lit(languages), col("lang")) - 1).cast("int")
        )
        is_sampled = (
            pmod(xxhash64("text"), get(lit(list(label_counts.values())), "language"))
            < rows_per_language
        )
        totals = _count_features(
            indexed.filter(is_sampled).select(
                "language", _sanitize_text("text").alias("text")
            ),
            alphabet,
        )
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    ngram_freqs = _normalize_counts(counts[:, 1:_NUM_BUCKETS])
    script_freqs = _normalize_counts(counts[:, _NUM_BUCKETS:])
    pooled_freqs = ngram_freqs.mean(axis=0)
    ratio = np.divide(
        ngram_freqs, pooled_freqs, out=np.ones_like(ngram_freqs), where=pooled_freqs > 0
    )
    weights = (
        np.log((1 - _SMOOTHING) * ratio + _SMOOTHING)
        * _WEIGHT_SCALE
        / len(NGRAM_HASH_MULTIPLIERS)
    )
    weights = np.pad(weights.round().astype(np.int16), ((0, 0), (1, 0)))
    return LanguageModel(languages, weights, script_freqs >= _SCRIPT_SHARE, alphabet)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    text_column: str = "text",
) -> DataFrame:
    """Add `lang_pred`, `lang_score` and `lang_spans` (`start`, exclusive `end`, `lang`; 0-based code point offsets).

    A language's score is the fraction of the text's letters in its spans, weighted by span confidence. The
    highest-scoring language is predicted, with ties broken by name. `switch_penalty` is in nats.

    Null texts and texts without letters get `und` with score 0. Letters in a script unseen during training count
    toward no language, so a text containing only those scores 0. Each row is classified independently on its full
    text. Input columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    packed = pack_rows(
        docs,
        labels=_predict_languages(
            docs.sparkSession, model, switch_penalty, text_column
        ),
    )
    labels = col("labels")
    return unpack_rows(
        packed,
        lang_pred=labels["lang"],
        lang_score=labels["score"],
        lang_spans=labels["spans"],
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Return the unchanged rows whose `identify_languages` score is at least `min_score`, which should be positive."""
    return docs.filter(
        _predict_languages(docs.sparkSession, model, SWITCH_PENALTY, text_column)[
            "score"
        ]
        >= min_score
    )


def _predict_languages(
    spark: SparkSession, model: LanguageModel, switch_penalty: float, text_column: str
) -> Column:
    broadcast_weights = spark.sparkContext.broadcast(model.weights)
    languages = model.languages
    written_in = model.written_in
    alphabet = model.alphabet

    @arrow_udf(_PREDICTION_SCHEMA)
    def language_labels(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(
            languages, broadcast_weights.value, written_in, alphabet
        )
        batches = _batch_texts(texts, min(_BATCH_BYTES, _BATCH_CELLS // len(languages)))
        return pa.concat_arrays(
            [local_model.label(batch, switch_penalty) for batch in batches]
        )

    return language_labels(_sanitize_text(text_column))


def _count_features(examples: DataFrame, alphabet: Alphabet) -> pa.Table:
    """Count n-gram buckets and scripts per language, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang: dict[int, np.ndarray] = {}
        for batch in batches:
            for lang_idx in batch["language"].unique().to_pylist():
                counts = counts_by_lang.setdefault(
                    lang_idx, np.zeros(_NUM_FEATURES, np.int64)
                )
                for texts in _batch_texts(
                    batch["text"].filter(pc.equal(batch["language"], lang_idx)),
                    _BATCH_BYTES,
                ):
                    for chunk in alphabet.words(" ".join(texts)):
                        counts[:_NUM_BUCKETS] += np.bincount(
                            chunk.grams.ravel(), minlength=_NUM_BUCKETS
                        )
                        counts[_NUM_BUCKETS:] += np.bincount(
                            chunk.script, minlength=NUM_SCRIPTS
                        )
        for lang_idx, counts in counts_by_lang.items():
            yield pa.record_batch(
                {
                    "cell": lang_idx * _NUM_FEATURES + np.flatnonzero(counts),
                    "count": counts[counts > 0],
                }
            )

    partial_counts = examples.mapInArrow(count_partition, "cell bigint, count bigint")
    return partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()


def _batch_texts(texts: pa.Array, batch_bytes: int) -> Iterator[list[str]]:
    """Yield consecutive texts in batches of about `batch_bytes` bytes."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // batch_bytes
    for indices in np.split(
        np.arange(len(texts)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        yield texts.take(indices).to_pylist()


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _sanitize_text(text_column: str) -> Column:
    return make_valid_utf8(coalesce(col(text_column).cast("string"), lit("")))
