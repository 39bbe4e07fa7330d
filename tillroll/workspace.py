"""Utilities for materializing intermediate results in the cluster's shared storage.

Data that a job reads more than once is written under ``spark.checkpoint.dir``. This truncates its
lineage and, unlike caching in executor memory or on local disk, survives executor loss.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_staged_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("staged")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    If that setting is missing, a local session uses a temporary directory that is deleted on exit.
    A cluster session raises ``RuntimeError``, because other nodes cannot access a local directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
                )
            checkpoint_root = tempfile.mkdtemp(prefix="tillroll-")
            atexit.register(shutil.rmtree, checkpoint_root, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_root)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint."""
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if (tracked_paths := _staged_paths.get(None)) is not None:
        checkpoint_path = (
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        tracked_paths.append((frame.sparkSession, checkpoint_path))
    return checkpointed_df


def save(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any existing output, and read it back."""
    frame.write.mode("overwrite").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def stage(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared directory.

    Prefer this to :func:`checkpoint` when readers benefit from column pruning or predicate
    pushdown, or when a downstream join should be planned with accurate size statistics.
    """
    staging_path = new_temp_path(frame.sparkSession, prefix)
    _staged_paths.get([]).append((frame.sparkSession, staging_path))
    return save(frame, staging_path)


def stage_sequentially(
    spark: SparkSession, df_builders: Sequence[Callable[[], DataFrame]], prefix: str
) -> DataFrame:
    """Build one or more DataFrames sequentially and materialize their union, like :func:`stage`.

    Intermediate data staged by each builder is deleted before the next one runs.
    """
    staging_path = new_temp_path(spark, prefix)
    _staged_paths.get([]).append((spark, staging_path))
    for build_df in df_builders:
        with short_lived_stages():
            frame = build_df()
            frame.write.mode("append").parquet(staging_path)
    return spark.read.schema(frame.schema).parquet(staging_path)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """On exit, delete only the staged data and checkpoints created in the block or decorated job.

    This keeps repeated runs from filling the shared directory. Any DataFrame the job returns must
    therefore be read from its final output.
    """
    tracked_paths: list[tuple[SparkSession, str]] = []
    token = _staged_paths.set(tracked_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for spark, path in tracked_paths:
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
