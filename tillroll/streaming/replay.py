"""Replay stored data as a feed, to backfill a streaming job's tables or to test the job."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from tillroll.session import parallelism
from tillroll.sources.archive import restore_files
from tillroll.streaming.runner import Feed
from tillroll.workspace import new_temp_path

_MIN_ROWS_PER_FILE = 20_000


def replay_rows(df: DataFrame, time_col: str, num_batches: int) -> DataFrame:
    """Replay ``df`` as a stream, with micro-batches ordered by a non-null timestamp column.

    The file source reads the oldest files first, so the data is split into time ranges with about
    equal row counts, which are written sequentially with the same number of files each.
    """
    spark = df.sparkSession
    fractions = [batch / num_batches for batch in range(1, num_batches + 1)]
    row_count, quantiles = df.agg(
        count("*"), percentile_approx(unix_micros(time_col), fractions)
    ).first()
    boundaries = [
        timestamp_micros(lit(micros)) for micros in sorted(set(quantiles or []))[:-1]
    ]
    files_per_batch = (
        min(math.ceil(row_count / num_batches / _MIN_ROWS_PER_FILE), parallelism(spark))
        or 1
    )

    feed = Feed(new_temp_path(spark, "feed"), files_per_batch)
    for lower, upper in pairwise([None, *boundaries, None]):
        batch_df = df if lower is None else df.filter(col(time_col) > lower)
        batch_df = (
            batch_df if upper is None else batch_df.filter(col(time_col) <= upper)
        )
        batch_df.repartition(files_per_batch).write.mode("append").parquet(feed.folder)
    return feed.parquet(spark, df.schema.toDDL())


def replay_files(archive: DataFrame, num_batches: int) -> Feed:
    """Restore the files archived in a table and return them as a feed, in no particular order."""
    return Feed(restore_files(archive), math.ceil(archive.count() / num_batches) or 1)
