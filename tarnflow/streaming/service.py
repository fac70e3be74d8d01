"""Run a stream as a long-lived service."""

import signal
import time
from threading import Event

from pyspark.sql.streaming import StreamingQuery

from tarnflow.service_log import log_event
from tarnflow.sources.kafka import compute_offset_lag
from tarnflow.streaming.job import StreamJob

METRICS_INTERVAL_S = 60
STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def serve(
    job: StreamJob, interval: str, metrics_interval_s: float = METRICS_INTERVAL_S
) -> None:
    """Trigger a micro-batch every `interval` and log metrics until a stop signal arrives or the query fails.

    Shutdown waits for the in-flight batch to commit. Any batch that is interrupted is replayed on restart.
    """
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in STOP_SIGNALS
    }
    try:
        _monitor_query(job.start(interval), stop_event, metrics_interval_s)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _monitor_query(
    query: StreamingQuery, stop_event: Event, metrics_interval_s: float
) -> None:
    log_event("started")
    tracker = _ProgressTracker(query)
    try:
        while not stop_event.is_set() and not query.awaitTermination(timeout=1):
            tracker.take()
            if tracker.age_s() >= metrics_interval_s:
                tracker.log()
        _await_current_batch(query)
    finally:
        query.stop()
        tracker.take()
        tracker.log()


def _await_current_batch(query: StreamingQuery) -> None:
    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(timeout=0.1):
            return


class _ProgressTracker:
    """Accumulates metrics from a query's progress updates, since Spark retains only the most recent ones."""

    def __init__(self, query: StreamingQuery) -> None:
        self._query = query
        self._last_batch_no = -1
        self._events = self._events_logged = 0
        self._lag: int | None = None
        self._logged_at = time.monotonic()

    def take(self) -> None:
        for progress in self._query.recentProgress:
            if progress.batchId > self._last_batch_no and progress.numInputRows:
                self._last_batch_no = progress.batchId
                self._events += progress.numInputRows
                self._lag = compute_offset_lag(
                    progress.sources[0].endOffset, progress.sources[0].latestOffset
                )

    def age_s(self) -> float:
        return time.monotonic() - self._logged_at

    def log(self) -> None:
        rate = (self._events - self._events_logged) / self.age_s()
        log_event(
            "metrics",
            events_total=self._events,
            events_per_s=round(rate, 2),
            lag=self._lag,
        )
        self._events_logged, self._logged_at = self._events, time.monotonic()
