"""SparkSession setup for the CLI, plus concurrency and configuration helpers."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Number of active default_settings contexts using each (session, config key) pair.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_CONF_LOCK = threading.Lock()


def build_session(app_name: str = "tillroll") -> SparkSession:
    """Get or create a session, leaving the master and resource settings to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    return builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets one action's straggler tasks overlap with other work. All actions run at once unless
    limited by ``max_workers``. Each inherits the caller's job group, scheduler pool and context
    variables.
    """
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the user has not set."""
    with _CONF_LOCK:
        managed_keys = [
            k
            for k in defaults
            if _conf_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            if not _conf_ref_counts[spark, key]:
                spark.conf.set(key, defaults[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    spark.conf.unset(key)


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-intensive work on small inputs.

    Adaptive query execution would otherwise coalesce such work into a single task.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def get_listing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism to avoid one task per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }


def get_small_file_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings for listing and reading large numbers of small files.

    Spark's default open cost of 4 MB per file packs only a few small files into each task. Each
    task would then write another small file for the next step to read.
    """
    return {"spark.sql.files.openCostInBytes": "128k", **get_listing_defaults(spark)}
