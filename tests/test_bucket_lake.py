"""Tests for BucketLake. A Hadoop ViewFS mount simulates a bucket reachable only through Spark's configuration."""

import json
import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tarnflow import cli
from tarnflow.plans.bucket_lake import BucketLake, StoreUnavailable
from tarnflow.sources.filesystem import STORE_ERRORS
from tests.support.rows import (
    DAY_1,
    DAY_2,
    list_data_files,
    append_source_file,
    table,
    values,
)


@pytest.fixture
def bucket(spark, tmp_path):
    """Yield the URI of a simulated bucket backed by the `objects` directory under `tmp_path`."""
    mount_table = f"b{uuid.uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./bucket"
    (tmp_path / "objects").mkdir()
    hadoop_conf.set(link_key, (tmp_path / "objects").as_uri())
    yield f"viewfs://{mount_table}/bucket/lake"
    hadoop_conf.unset(link_key)


def batch(spark, batch_id, *events):
    return table(spark, "outbox_events", events).withColumn("batch_id", lit(batch_id))


def test_load_saves_and_converts_batches_idempotently(spark, bucket, tmp_path):
    lake = BucketLake(spark, bucket)
    first_batch_df = batch(
        spark, "b1", {"event_id": "a"}, {"event_id": "undated", "event_time": "soon"}
    )
    assert lake.load(first_batch_df).days == (DAY_1,)
    assert lake.load(
        batch(spark, "b2", {"event_id": "b", "event_time": "2026-01-02"})
    ).days == (DAY_2,)
    lake.load(first_batch_df)

    assert values(lake.processed.events.read(), "event_id") == ["a", "b"]
    assert values(lake.quarantine.read(), "reason") == ["bad_timestamp"]
    files_per_zone = Counter(
        key.split("/")[1] for key in list_data_files(tmp_path / "objects/lake")
    )
    assert files_per_zone == {"raw": 2, "processed": 2, "quarantine": 1}


def test_load_bucket_command_loads_outbox(spark, bucket, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    append_source_file(
        table(spark, "outbox_events", [{"event_id": "a"}, {"event_id": "b"}]),
        tmp_path / "outbox",
    )
    cli.main(["load-bucket", str(tmp_path / "outbox"), bucket, "b1"])
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["rows"] == 2


@pytest.mark.parametrize(
    "root", ["", "{folder}/lake", "file://{folder}/lake", "unknown://bucket/lake"]
)
def test_invalid_store_uri_does_not_fall_back_to_local_disk(spark, tmp_path, root):
    with pytest.raises(StoreUnavailable):
        BucketLake(spark, root.format(folder=tmp_path))
    assert not list(tmp_path.iterdir())


def test_unwritable_store_fails_fast(spark, bucket, tmp_path):
    (tmp_path / "objects/lake").touch()
    with pytest.raises(StoreUnavailable):
        BucketLake(spark, bucket)


@pytest.mark.parametrize("zone", ["raw", "processed"])
def test_load_raises_on_write_failure(spark, bucket, tmp_path, zone):
    lake = BucketLake(spark, bucket)
    (tmp_path / "objects/lake/data").mkdir()
    (tmp_path / "objects/lake/data" / zone).touch()
    with pytest.raises(STORE_ERRORS):
        lake.load(batch(spark, "b1", {"event_id": "a"}))
