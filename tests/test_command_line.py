"""End-to-end tests that run CLI jobs in sequence against real directories."""

import json
import logging
import os
import signal
import time
from dataclasses import replace

import pytest

from tarnflow import cli
from tarnflow.monitoring.counters import (
    aggregate_consumer_counters,
    aggregate_producer_counters,
)
from tarnflow.quality.raw_files import reconcile_batches_with_logs
from tarnflow.service_log import read_service_logs
from tarnflow.sources.raw_zone import RawZone
from tarnflow.sources.topics import FolderTopics
from tarnflow.streaming.job import StreamJob
from tarnflow.streaming.service import serve
from tests.support.rows import event, append_source_file, messages, table, values


@pytest.fixture
def run(spark, monkeypatch, capsys, tmp_path):
    """Provide a CLI runner that expands @ to `tmp_path`, appends stderr to service.log and returns the summary."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command):
        cli.main(command.replace("@", f"{tmp_path}/").split())
        captured = capsys.readouterr()
        with (tmp_path / "service.log").open("a") as log_file:
            log_file.write(f"a line from another logger\n{captured.err}")
        return json.loads(captured.out.splitlines()[-1])

    return run_command


def test_pipeline_from_publish_to_backfill(spark, run, tmp_path):
    outbox_rows = [
        {"event_id": "a"},
        {"event_id": "a"},
        {"event_id": "b"},
        {"event_time": "soon"},
    ]
    append_source_file(table(spark, "outbox_events", outbox_rows), tmp_path / "outbox")
    append_source_file(
        table(
            spark, "dead_letters", [{"letter_body": f'{{"events": [{event("c")}]}}'}]
        ),
        tmp_path / "letters",
    )

    assert (
        run("publish @outbox @topics --dead-letters @refused --batch-size 3")[
            "batches_sent"
        ]
        == 2
    )
    assert run("ingest @topics @raw @state --mirrors @copy")["events"] == 3
    assert run("convert @raw @lake --days pending")["rows"] == 3
    assert run("dedup @lake @unique") == {"rows_before": 3, "rows_after": 2}

    logs_df = read_service_logs(spark, str(tmp_path / "service.log"))
    assert sum(values(aggregate_producer_counters(logs_df), "events_sent")) == 4
    assert sum(values(aggregate_consumer_counters(logs_df), "events_processed")) == 3
    assert values(
        reconcile_batches_with_logs(RawZone(spark, str(tmp_path / "copy")), logs_df),
        "status",
    ) == ["ok"]

    assert run("replay @letters @raw @unusable") == {"replayed": 1}
    assert run("merge @raw @lake") == {"days": ["2026-01-01"]}
    assert run("compact @raw @compacted") == {"files": 1}
    assert run("mirror-raw @compacted @raw-bucket --best-effort") == {"missing": 1}
    assert run("mirror-processed @lake @lake-bucket") == {"days": ["2026-01-01"]}
    assert run("backfill @lake-bucket @new-topics 2026-01-01 2026-01-31") == {
        "sent": 3,
        "skipped": 0,
    }


def test_save_resume_and_watch_commands(spark, run, tmp_path):
    append_source_file(
        table(spark, "outbox_events", [{"event_id": event_id} for event_id in "aab"]),
        tmp_path / "outbox",
    )
    append_source_file(
        table(spark, "delivery_acks", [{"event_id": "a"}]), tmp_path / "acks"
    )
    append_source_file(
        table(spark, "service_logs", [{"message": "save_failed"}] * 3),
        tmp_path / "logs",
    )
    append_source_file(table(spark, "lake_events", [{}, {}]), tmp_path / "events")

    assert run("save @outbox @raw @refused b1")["event_count"] == 3
    assert run("publish @outbox @topics") == {"events_sent": 3}
    assert [run("resume @topics audit @groups")["decoded"] for _ in range(2)] == [3, 0]
    assert run("watch-minutes @topics @minutes") == {"windows": 1}
    assert run("watch-unique @topics @unique") == {"events": 2}
    assert run("watch-users @events @users") == {"users": 1}
    assert run("watch-acks @outbox @acks @alerts") == {"unconfirmed": 1}
    assert run("watch-breakers @logs @breakers") == {"open": 1}


def test_produce_upkeep_audit_and_expire_commands(spark, run, tmp_path):
    append_source_file(
        table(
            spark,
            "outbox_events",
            [{"event_id": "a"}, {"event_id": "b", "event_time": "?"}],
        ),
        tmp_path / "outbox",
    )
    assert run("produce @outbox @topics @producer")["events_sent"] == 2
    summary = run("upkeep @topics @lake @bucket")
    assert (summary["grown_days"], summary["files"], summary["days"]) == (
        ["2026-01-01"],
        {"ok": 1},
        {"current": 1},
    )
    (topic_audit,) = run("audit @topics @producer @lake/landing @lake/state")["topics"]
    assert list(topic_audit.values()) == ["events", 2, 2, 0, 1, 1, 0]
    assert (
        run("expire @lake/landing @lake/data/processed/events --as-of 2999-01-01")[
            "expired"
        ]
        == 1
    )


def test_query_command_runs_named_query(spark, run, sample_dir, tmp_path):
    run(f"query latency_percentiles {sample_dir} --output @result")
    assert values(spark.read.parquet(str(tmp_path / "result")), "worker_role") == [
        "consumer",
        "producer",
    ]
    with pytest.raises(SystemExit, match="consumer_lag"):
        run("query unknown @tables")


def test_service_logs_metrics_and_stops_on_sigterm(spark, caplog, tmp_path):
    def stop_on_nonzero_metrics(record):
        if record.getMessage() == "metrics" and record.details["events_total"]:
            signal.raise_signal(signal.SIGTERM)
        return True

    append_source_file(messages(spark, "{}", "{}"), tmp_path / "topics")
    stream_df = FolderTopics(spark, str(tmp_path / "topics")).stream()
    caplog.set_level(logging.INFO, "tarnflow")
    with caplog.filtering(stop_on_nonzero_metrics):
        serve(
            StreamJob(
                stream_df, lambda batch_df, _: batch_df.count(), str(tmp_path / "state")
            ),
            "1 second",
            0.1,
        )

    log_records = [record for record in caplog.records if record.name == "tarnflow"]
    assert (log_records[0].getMessage(), log_records[-1].details["events_total"]) == (
        "started",
        2,
    )
    assert not spark.streams.active


def test_in_flight_batch_commits_after_sigterm(spark, tmp_path):
    batch_results = []

    def send_sigterm_mid_batch(batch_df, _):
        os.kill(os.getpid(), signal.SIGTERM)
        time.sleep(2.5)
        batch_results.append(batch_df.count())

    append_source_file(messages(spark, "{}"), tmp_path / "topics")
    job = StreamJob(
        FolderTopics(spark, str(tmp_path / "topics")).stream(),
        send_sigterm_mid_batch,
        str(tmp_path / "state"),
    )
    serve(job, "1 second")
    replace(job, store_batch=lambda *_: batch_results.append("again")).drain()
    assert batch_results == [1]
