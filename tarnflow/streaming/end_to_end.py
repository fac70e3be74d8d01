"""Keep the Parquet zone up to date, either with scheduled runs from the topics or from a stream of raw lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tarnflow.operators.clean import clean_lines, should_quarantine, is_valid_line
from tarnflow.plans.convert import ConversionResult, convert_new_batches
from tarnflow.scratch import cached
from tarnflow.sources.processed_zone import STREAMED, ProcessedZone
from tarnflow.sources.raw_zone import select_day_file_lines
from tarnflow.sources.topics import Topics
from tarnflow.streaming.ingest import RawIngest
from tarnflow.streaming.job import StreamJob


def ingest_and_convert(
    source: Topics,
    ingest: RawIngest,
    processed_zone: ProcessedZone,
    batch_size: int | None = None,
) -> ConversionResult:
    """Drain the topics into the raw zone, then convert only the new batches. Intended for scheduled runs."""
    ingest.job(source, batch_size).drain()
    return convert_new_batches(ingest.zone, processed_zone)


def build_cleaning_job(lines: DataFrame, processed_zone: ProcessedZone) -> StreamJob:
    """Build a job that cleans raw lines and appends them to their source files' day partitions, however old.

    Files are marked as streamed in the ledger, so the converter neither reprocesses them nor rebuilds their days.
    """

    def store_batch(batch_df: DataFrame, batch_id: str) -> None:
        zone = ProcessedZone(batch_df.sparkSession, processed_zone.events.root)
        zone.finish_appends()
        if zone.ledger.has(batch_id):
            return
        with cached(clean_lines(batch_df)) as cleaned:
            quarantined = cleaned.filter(should_quarantine()).withColumnRenamed(
                "outcome", "reason"
            )
            ledger_entries = cleaned.select(
                "object_key", "folder_day", lit(STREAMED).alias("size")
            ).distinct()
            zone.append(
                cleaned.filter(is_valid_line()), quarantined, ledger_entries, batch_id
            )

    return StreamJob(
        select_day_file_lines(lines),
        store_batch,
        f"{processed_zone.meta_root}/checkpoint",
    )
