"""Simulate executor loss in a local Spark session."""

from contextlib import contextmanager
from threading import Event, Thread


@contextmanager
def losing_executor_data(spark):
    """Repeatedly drop all shuffle outputs and cached blocks to force Spark to recompute them.

    The interval grows exponentially so that jobs can still finish on slow machines.
    """
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def drop_executor_data():
        interval_s = 0.4
        while not stop_event.wait(interval_s):
            interval_s *= 1.15
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = Thread(target=drop_executor_data)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
