"""Size-bounded sharding using extendible hashing.

A shard holds the rows whose key hashes share a bit prefix. A bucket splits on the next bit only while it exceeds the
size limit, so as a corpus grows, shards that still fit keep their ids and their rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    zeroifnull,
)

from tarnflow.functions.numbers import salt_hash
from tarnflow.llm.addresses import HASH_BITS, ROOT_BUCKET, address, prefix
from tarnflow.llm.frames import pack_rows, unpack_rows
from tarnflow.operators.joins import Lookup, lookup_join
from tarnflow.operators.ordered import with_running_aggregates, with_row_number
from tarnflow.scratch import materialize, materialize_with_metric

SHARD_BYTES = 64 * 1024 * 1024
BITS_PER_PASS = 12
MANIFEST_FOLDER = "_manifest"


class Sharding:
    """Assign a DataFrame's rows to shards. A row's size is the UTF-8 byte length of its text, or 0 if the text is null.

    A shard id is `h` followed by its hash prefix, e.g. `h0110`. Rows with the same key, such as duplicates or null
    keys, cannot be split by hash, so if their total size exceeds the limit they go to numbered overflow pages, e.g.
    `h0110-3`. The limit is inclusive, and a shard exceeds it only if a single text does. Empty input has no shards.

    `manifest` lists each shard's `shard_id`, `bytes` and `rows`, and `count` is the number of shards.
    """

    def __init__(
        self,
        rows: DataFrame,
        max_bytes: int = SHARD_BYTES,
        key_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        text_bytes = zeroifnull(octet_length(text_column)).cast("bigint")
        packed_rows = pack_rows(
            rows, address=address(col(key_column)), bytes=text_bytes
        )
        buckets = materialize(
            _split_oversized_buckets(
                materialize(packed_rows.select("address", "bytes")), max_bytes
            )
        )
        is_overflowing = (col("bytes") > max_bytes) & (col("rows") > 1)
        sharded_rows = _placed(packed_rows, buckets.filter(~is_overflowing))
        manifest = buckets.filter(~is_overflowing)
        overflow_buckets = Lookup(
            buckets.filter(is_overflowing).select(
                col("lowest").alias("address"), "shard_id", "largest"
            )
        )
        if not overflow_buckets.is_empty():
            paged_rows = materialize(
                _paginate_by_bytes(
                    overflow_buckets.join(packed_rows, ["address"]), max_bytes
                )
            )
            page_sizes = paged_rows.groupBy("shard_id").agg(
                F.sum("bytes").alias("bytes"), count("*").alias("rows")
            )
            sharded_rows = sharded_rows.union(
                lookup_join(paged_rows.drop("bytes"), page_sizes, ["shard_id"]).select(
                    *sharded_rows.columns
                )
            )
            manifest = manifest.unionByName(page_sizes, allowMissingColumns=True)
        self._placed = sharded_rows
        self.manifest, self.count = materialize_with_metric(
            manifest.select("shard_id", "bytes", "rows"), count("*")
        )

    def assigned(self) -> DataFrame:
        """Return every row with its `shard_id` and `shard_bytes`, overwriting existing columns with those names."""
        return _unpack_sharded_rows(self._placed)

    def write(self, output_dir: str) -> DataFrame:
        """Write one Parquet file per shard, each in its own task, then write the manifest. Return the written rows."""
        shard_ids = self.manifest.select("shard_id", lit(True).alias("listed"))
        with_shard_number = lookup_join(
            self._placed,
            with_row_number(shard_ids, ["listed"], ["shard_id"]),
            ["shard_id"],
        )
        rows = _unpack_sharded_rows(
            with_shard_number.repartitionById(
                max(self.count, 1), (col("row_no") - 1).cast("int")
            )
        )
        rows.write.partitionBy("shard_id").parquet(output_dir, compression="zstd")
        self.manifest.write.parquet(f"{output_dir}/{MANIFEST_FOLDER}")
        return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def _unpack_sharded_rows(sharded_rows: DataFrame) -> DataFrame:
    return unpack_rows(sharded_rows, shard_id=col("shard_id"), shard_bytes=col("bytes"))


def _placed(packed_rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return each `row` that hashes to one of the buckets, with that bucket's `shard_id` and `bytes`.

    The directory is indexed by the hash prefix at the minimum bucket depth, and each slot lists the few buckets under
    it. Indexing at the maximum depth instead would let one huge text double the directory size dozens of times.
    """
    min_depth = buckets.agg(zeroifnull(F.min("depth"))).first()[0]
    bucket_list = collect_list(struct("bucket", "depth", "shard_id", "bytes")).alias(
        "buckets"
    )
    directory = buckets.groupBy(prefix("lowest", min_depth).alias("slot")).agg(
        bucket_list
    )
    rows_with_buckets = lookup_join(
        packed_rows.withColumn("slot", prefix("address", min_depth)),
        directory,
        ["slot"],
    )
    matching_buckets = F.filter(
        "buckets", lambda bucket: prefix("address", bucket["depth"]) == bucket["bucket"]
    )
    return rows_with_buckets.select("row", inline(matching_buckets)).select(
        "row", "shard_id", "bytes"
    )


def _paginate_by_bytes(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Split each key's rows into pages by cumulative bytes, leaving headroom in every page for its `largest` row."""
    salted_rows = rows.withColumn("tie", salt_hash("bytes"))
    with_offsets = with_running_aggregates(
        salted_rows, ["address"], ["tie"], before=(F.sum, col("bytes"))
    )
    page_number = call_function(
        "div", zeroifnull("before"), greatest(max_bytes - col("largest") + 1, lit(1))
    )
    return with_offsets.select(
        "row", concat_ws("-", "shard_id", page_number).alias("shard_id"), "bytes"
    )


def _split_oversized_buckets(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets and return the leaves. Each pass resolves `BITS_PER_PASS` levels from one histogram."""
    needs_split = (col("bytes") > max_bytes) & (col("lowest") < col("highest"))
    leaf_buckets = []
    for min_depth in range(0, HASH_BITS, BITS_PER_PASS):
        max_depth = min_depth + BITS_PER_PASS
        buckets = materialize(_bucket_sizes(rows, min_depth, max_depth))
        children = buckets.filter(needs_split).select(
            explode(_child_buckets(col("bucket"))).alias("bucket")
        )
        leaf_buckets.append(
            buckets.filter(~needs_split).join(children, "bucket", "left_semi")
        )
        leaf_buckets.append(
            buckets.filter(~needs_split & (col("bucket") == ROOT_BUCKET))
        )
        pending_buckets = Lookup(
            buckets.filter(needs_split & (col("depth") == max_depth)).select("bucket")
        )
        if pending_buckets.is_empty():
            break
        rows = pending_buckets.join(
            rows.withColumn("bucket", prefix("address", max_depth)),
            ["bucket"],
            "left_semi",
        )
    shard_id = concat(lit("h"), substring(F.bin("bucket"), 2, HASH_BITS))
    return reduce(DataFrame.unionByName, leaf_buckets).withColumn("shard_id", shard_id)


def _bucket_sizes(rows: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute statistics for non-empty buckets from `min_depth` to `max_depth`, rolled up from the deepest level."""
    stat_columns = ("bytes", "rows", "lowest", "highest", "largest")
    deepest_stats = rows.groupBy(prefix("address", max_depth)).agg(
        F.sum("bytes"), count("*"), F.min("address"), F.max("address"), F.max("bytes")
    )
    stats_by_depth = deepest_stats.toDF("bucket", *stat_columns).withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    rolled_up = stats_by_depth.groupBy(prefix("lowest", col("depth")), "depth").agg(
        F.sum("bytes"),
        F.sum("rows"),
        F.min("lowest"),
        F.max("highest"),
        F.max("largest"),
    )
    return rolled_up.toDF("bucket", "depth", *stat_columns)


def _child_buckets(bucket: Column) -> Column:
    return array(2 * bucket, 2 * bucket + 1)
