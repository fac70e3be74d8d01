"""Queries that apply the corpus operators to full tables. Each takes a SparkSession and the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from tarnflow.functions.numbers import finite_or_null
from tarnflow.functions.text import lower_hex
from tarnflow.llm.decontamination import mark_contaminated
from tarnflow.llm.language import identify_languages, train_language_model
from tarnflow.llm.line_dedup import remove_repeated_lines
from tarnflow.llm.mixing import CorpusMixer, assign_round_robin_weights
from tarnflow.llm.pii import PII_KINDS, detect_pii
from tarnflow.llm.search import top_k_inner_products
from tarnflow.llm.sharding import Sharding
from tarnflow.llm.simhash import cluster_near_duplicates
from tarnflow.llm.tables import read_corpus_table, read_documents
from tarnflow.llm.words import word_count
from tarnflow.scratch import create_scratch_folder

QUANTIZATION_STEPS = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5

SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_BUDGET_RATIO = 1.5
MAX_REPEATS = 2


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", lpad(lower_hex("fingerprint"), 16, "0"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, return the top five other embeddings by inner product, with components quantized to 1/256."""
    quantized = transform(
        "embedding",
        lambda component: floor(
            QUANTIZATION_STEPS * finite_or_null(component.cast("double"))
        ),
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    neighbours = top_k_inner_products(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )
    return neighbours.withColumnRenamed("match_id", "vec_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts by kind and a digest of plain spans, plus all plain and obfuscated spans."""
    docs_with_spans = detect_pii(read_documents(spark, data_dir))
    plain_spans = F.filter("pii_spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs_with_spans.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 64 MiB of text, then read back each document's shard and size in bytes."""
    sharded_docs = Sharding(read_documents(spark, data_dir)).write(
        f"{create_scratch_folder(spark, 'shards')}/documents"
    )
    text_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return sharded_docs.select(
        "doc_id", "shard_id", "shard_bytes", text_bytes.alias("bytes")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then return every document's predicted language and span count."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir)
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        size("lang_spans").alias("n_spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with at least 80% word overlap with an earlier line, and count the removed lines per document."""
    deduplicated = remove_repeated_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", size("removed_lines").alias("n_removed"), "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    flagged_docs = mark_contaminated(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return flagged_docs.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    mixer, thresholds = build_standard_mix(read_documents(spark, data_dir))
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed_docs = mixer.with_copies(mixer.sized, thresholds)
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def build_standard_mix(docs: DataFrame) -> tuple[CorpusMixer, DataFrame]:
    """Build a mixer and thresholds for a 150% word budget, round-robin source weights 5/2/1 and at most two epochs."""
    mixer = CorpusMixer(docs, word_count(col("text")))
    weights = assign_round_robin_weights(mixer.sources, SOURCE_WEIGHTS)
    return mixer, mixer.thresholds(
        weights, [TOKEN_BUDGET_RATIO * mixer.tokens], MAX_REPEATS
    )
