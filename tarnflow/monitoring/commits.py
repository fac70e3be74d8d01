"""Offset commit history analysis: message commit latency and consumer group rewinds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    shiftright,
    stack,
    struct,
    zeroifnull,
)

from tarnflow.functions.offsets import count_offsets_from, offset_bitmask, word_start
from tarnflow.functions.times import seconds_between
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.ordered import with_running_aggregates, id_block
from tarnflow.schemas import GROUP_PARTITION_KEYS, PARTITION_KEYS, POSITION_KEYS
from tarnflow.scratch import materialize, materialize_with_metric

# Each index page in the catch-up search holds 2^6 = 64 commit spans.
PAGE_BITS = 6


def compute_commit_wait_times(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute how long messages waited for the first commit past their offset, per consumer group and partition.

    Messages and commits are unioned and scanned in descending offset order with a running minimum of the commit
    time. This avoids joining every message to all later commits.
    """
    group_partitions = commits.select(*GROUP_PARTITION_KEYS).distinct()
    group_messages = lookup_join(
        messages.select(*POSITION_KEYS, "appended_at").distinct(),
        group_partitions,
        PARTITION_KEYS,
    )
    first_commits = commits.groupBy(
        *GROUP_PARTITION_KEYS, (col("next_offset") - 1).alias("msg_offset")
    ).agg(F.min("committed_at").alias("committed_at"))
    with_commit_times = with_running_aggregates(
        group_messages.unionByName(first_commits, allowMissingColumns=True),
        GROUP_PARTITION_KEYS,
        [desc("msg_offset"), asc_nulls_last("committed_at")],
        -id_block("msg_offset"),
        covered_at=(F.min, col("committed_at")),
    )
    delay = seconds_between("appended_at", "covered_at")
    return (
        with_commit_times.filter(col("appended_at").isNotNull())
        .groupBy(*GROUP_PARTITION_KEYS)
        .agg(
            count("*").alias("messages"),
            count_if(delay.isNull()).alias("uncovered"),
            avg(delay).alias("mean_delay_s"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def find_rewinds(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer group's offset, with the replayed message count and catch-up time."""
    order_columns = ["committed_at", "commit_id"]
    commit = struct(*order_columns, "next_offset")
    history = with_running_aggregates(
        commits,
        GROUP_PARTITION_KEYS,
        order_columns,
        previous=(F.max, commit),
        step=(F.sum, lit(1)),
    )
    history, last_step = materialize_with_metric(
        history.fillna(0, ["step"]), F.max("step")
    )
    rewinds = history.select(
        "commit_id",
        *GROUP_PARTITION_KEYS,
        "committed_at",
        col("previous.next_offset").alias("from_offset"),
        col("next_offset").alias("to_offset"),
        "step",
    ).filter(col("to_offset") < col("from_offset"))
    return (
        rewinds.drop("step")
        .join(_count_replayed_messages(rewinds, messages), "commit_id")
        .join(_find_catch_up_times(rewinds, history, last_step), "commit_id")
    )


def _count_replayed_messages(rewinds: DataFrame, messages: DataFrame) -> DataFrame:
    """Count messages per rewound range: those at or above the lower bound minus those at or above the upper bound."""
    word_keys = [*PARTITION_KEYS, "word_start"]
    signed_bounds = stack(lit(2), lit(1), col("to_offset"), lit(-1), col("from_offset"))
    bounds = rewinds.select(
        "commit_id", *PARTITION_KEYS, signed_bounds.alias("sign", "msg_offset")
    ).select("*", word_start())
    bitmap_words = (
        messages.select(
            *PARTITION_KEYS,
            word_start(),
            offset_bitmask().alias("bits"),
            lit(False).alias("has_end"),
        )
        .union(bounds.select(*word_keys, lit(0), lit(True)))
        .groupBy(*word_keys)
        .agg(bit_or("bits").alias("bits"), bool_or("has_end").alias("has_end"))
    )
    descending = [desc("word_start")]
    suffix_counts = with_running_aggregates(
        bitmap_words,
        PARTITION_KEYS,
        descending,
        -id_block("word_start"),
        above=(F.sum, bit_count("bits")),
    )
    count_from_bound = zeroifnull("above") + count_offsets_from(
        col("bits"), col("msg_offset")
    )
    bounds_with_counts = bounds.join(suffix_counts.filter("has_end"), word_keys)
    return bounds_with_counts.groupBy("commit_id").agg(
        F.sum(col("sign") * count_from_bound).alias("reread")
    )


def _find_catch_up_times(
    rewinds: DataFrame, history: DataFrame, last_step: int
) -> DataFrame:
    """Find the first later commit that reaches each pre-rewind offset, without joining to all later commits.

    The search is hierarchical, narrowing from long spans of commits to single commits. At each level, the target
    span is either on the same page as the rewind's own span or inside the span found at the previous level.
    """
    search_state = rewinds.select(
        "commit_id",
        *GROUP_PARTITION_KEYS,
        "step",
        "from_offset",
        lit(None).alias("span"),
    )
    for span_bits in reversed(range(PAGE_BITS, last_step.bit_length(), PAGE_BITS)):
        search_state = materialize(
            _refine_catch_up_search(search_state, history, span_bits)
        )
    return _refine_catch_up_search(search_state, history, 0).select(
        "commit_id", col("started_at").alias("caught_up_at")
    )


def _refine_catch_up_search(
    search_state: DataFrame, history: DataFrame, span_bits: int
) -> DataFrame:
    """Find the first later `span` of 2^span_bits commits that reaches each pre-rewind offset.

    At most two pages are read per rewind.
    """
    current_span = shiftright("step", span_bits)
    pages = (
        history.groupBy(*GROUP_PARTITION_KEYS, current_span.alias("span"))
        .agg(
            F.max("next_offset").alias("peak"),
            F.min("committed_at").alias("started_at"),
        )
        .groupBy(*GROUP_PARTITION_KEYS, shiftright("span", PAGE_BITS).alias("page"))
        .agg(collect_list(struct("span", "peak", "started_at")).alias("spans"))
    )
    candidate_pages = search_state.withColumn(
        "page",
        explode(array_compact(array(shiftright(current_span, PAGE_BITS), "span"))),
    )
    matching_spans = F.filter(
        "spans",
        lambda entry: (entry.span > current_span) & (entry.peak >= col("from_offset")),
    )
    rewind_keys = ["commit_id", *GROUP_PARTITION_KEYS, "step", "from_offset"]
    return (
        candidate_pages.join(pages, [*GROUP_PARTITION_KEYS, "page"])
        .select(*rewind_keys, inline(array(array_min(matching_spans))))
        .groupBy(*rewind_keys)
        .agg(F.min("span").alias("span"), F.min("started_at").alias("started_at"))
    )
