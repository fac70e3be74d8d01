"""Test the parts of the Kafka adapter that need no broker. Addresses and offsets are synthetic."""

from pyspark.sql.functions import col, lit, spark_partition_id

from tarnflow.sources.kafka import (
    KafkaTopics,
    from_records,
    compute_offset_lag,
    open_topics,
    to_records,
)
from tarnflow.sources.topics import FolderTopics
from tests.support.rows import NOON, get_executed_plan, messages


def test_open_topics_resolves_kafka_and_folder_addresses(spark):
    assert open_topics(spark, "/some/folder") == FolderTopics(spark, "/some/folder")
    assert open_topics(spark, "kafka://one:9092").topics == ["events"]


def test_writes_are_acknowledged_compressed_and_idempotent(spark):
    options = open_topics(spark, "kafka://one:9092,two:9092").write_options()
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert options["kafka.acks"] == "all"
    assert options["kafka.compression.type"] == "snappy"
    assert options["kafka.enable.idempotence"] == "true"


def test_streams_read_committed_messages_from_earliest_offset_in_bounded_batches(spark):
    options = open_topics(spark, "kafka://one:9092/a,b").stream_options(batch_size=1000)
    assert options["subscribe"] == "a,b"
    assert options["kafka.isolation.level"] == "read_committed"
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        1000,
    )


def test_to_records_partitions_by_key_and_preserves_order(spark):
    sequence_no = 500 - col("id")
    outgoing_df = spark.range(500).withColumns(
        {
            "topic": lit("t"),
            "sequence_no": sequence_no,
            "msg_key": col("id") % 7,
            "msg_value": sequence_no,
        }
    )
    records = to_records(outgoing_df).withColumn("task", spark_partition_id()).collect()
    for key in range(7):
        key_records = [record for record in records if record.key == key]
        assert len({record.task for record in key_records}) == 1
        assert [record.value for record in key_records] == sorted(
            record.value for record in key_records
        )


def test_to_records_skips_shuffle_when_ordering_is_disabled(spark):
    assert "Exchange" not in get_executed_plan(
        to_records(messages(spark, "{}"), keep_order=False)
    )


def test_from_records_converts_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    actual = from_records(
        spark.createDataFrame([(None, b"{}", "events", 0, 1, NOON)], schema)
    )
    assert actual.dtypes == messages(spark, "{}").dtypes
    assert actual.collect() == messages(spark, "{}").collect()


def test_offset_lag_sums_across_topics_and_partitions():
    assert (
        compute_offset_lag(
            '{"a": {"0": 5, "1": 9}}', '{"a": {"0": 8, "1": 9}, "b": {"0": 2}}'
        )
        == 5
    )
    assert compute_offset_lag('{"logOffset":3}', "None") is None


def test_tail_options_start_at_timestamp_and_fall_back_to_latest(spark):
    options = KafkaTopics(spark, "broker:9092").tail_options("a,b", since_ms=1000)
    assert (options["subscribe"], options["startingTimestamp"]) == ("a,b", 1000)
    assert options["startingOffsetsByTimestampStrategy"] == "latest"
