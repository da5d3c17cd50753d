"""Spark session configuration and concurrent job execution."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single feature store plan generates roughly enough classes to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No stream drops late rows, so state is never evicted and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_JOBS = 12


def build_session(
    app_name: str = "creditloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are the cluster's to set."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def run_concurrently[T](
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs in a thread pool so that straggler tasks don't leave executors idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


class ResourceLimiter:
    """Weighted semaphore that limits the total use of a resource, such as cached rows, across concurrent jobs."""

    def __init__(self):
        self._held = 0
        self._released = threading.Condition()

    @contextmanager
    def hold(self, amount: int, limit: int) -> Iterator[None]:
        """Acquire ``amount``, blocking until it fits within ``limit``. Oversized requests wait for exclusive access."""
        with self._released:
            self._released.wait_for(
                lambda: not self._held or self._held + amount <= limit
            )
            self._held += amount
        try:
            yield
        finally:
            with self._released:
                self._held -= amount
                self._released.notify_all()
