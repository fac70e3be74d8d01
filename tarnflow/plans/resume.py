"""Resume a consumer group from its committed offsets as a batch job."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_micros, unix_micros

from tarnflow.operators.decode import parse_messages
from tarnflow.operators.documents import is_document
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.offsets import build_commits, get_group_positions, is_unread
from tarnflow.schemas import PARTITION_KEYS, TABLE_SCHEMAS
from tarnflow.scratch import cached
from tarnflow.sources.batch_table import BatchTable, make_numbered_batch_id

_READ_COUNTS_SCHEMA = (
    "resumed_at bigint, first_offset bigint, messages bigint, decoded bigint"
)


class ConsumerGroup:
    """A consumer group backed by two tables under `root`: its `decoded` messages and its offset `commits`."""

    def __init__(self, spark: SparkSession, root: str, group: str) -> None:
        folder = f"{root}/group-{quote(group, safe='')}"
        self.group = group
        self.decoded = BatchTable(
            spark, f"{folder}/messages", TABLE_SCHEMAS["topic_messages"]
        )
        self.commits = BatchTable(
            spark,
            f"{folder}/commits",
            f"{TABLE_SCHEMAS['offset_commits']}, {_READ_COUNTS_SCHEMA}",
        )

    def resume(self, messages: DataFrame, previous_commits: DataFrame) -> DataFrame:
        """Consume each partition from its latest committed offset, or from the beginning if it has none.

        Decoded messages are written before offsets are committed. If the job fails in between, the next run
        reprocesses and overwrites the same batch. Returns the new commits with their message counts.
        """
        history = previous_commits.unionByName(
            self.commits.read().select(*previous_commits.columns)
        )
        batch_id = make_numbered_batch_id("resume", self.commits.next_batch_no())
        with_positions = lookup_join(
            messages, get_group_positions(history, self.group), PARTITION_KEYS, "left"
        )
        unread = with_positions.filter(is_unread()).distinct()

        with cached(
            parse_messages(unread, {}).select(
                *unread.columns, is_document().alias("decodes")
            )
        ) as consumed:
            self.decoded.write(consumed.filter("decodes"), batch_id)
            self.commits.write(self._new_commits(consumed, history), batch_id)
        return self.commits.read().filter(col("batch_id") == batch_id)

    def _new_commits(self, consumed: DataFrame, history: DataFrame) -> DataFrame:
        """Build offset commits timestamped after all previous commits, even with clock skew between machines."""
        min_commit_time = history.agg(
            timestamp_micros(unix_micros(F.max("committed_at")) + 1)
        ).scalar()
        partition_stats = consumed.groupBy(*PARTITION_KEYS).agg(
            F.max("position").alias("resumed_at"),
            F.min("msg_offset").alias("first_offset"),
            count("*").alias("messages"),
            count_if("decodes").alias("decoded"),
            (F.max("msg_offset") + 1).alias("next_offset"),
        )
        return build_commits(partition_stats, self.group, min_commit_time)
