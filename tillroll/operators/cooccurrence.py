"""Exact co-occurrence counts for item pairs within groups, such as baskets or buyers.

This is the product of a sparse group-by-item matrix with its transpose. Each task multiplies its
own groups in NumPy and emits partial sums, one row per item, so Spark never materializes a row per
group and pair. Skew from very large groups, such as a card shared by a whole shop, is handled in
two ways:

* large groups are split into bounded segments, and segment pairs are distributed across tasks;
* the few largest groups are not expanded into pairs. Each item stores its membership in them as a
  bitmask, and the number of bits that two items share is added to their count afterwards.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillroll.operators.joins import null_safe_join
from tillroll.operators.ordering import SortOrder, add_row_numbers
from tillroll.operators.ranking import get_top_k_rows
from tillroll.session import parallelism
from tillroll.workspace import checkpoint, stage

SEGMENT_SIZE = 1024

# Number of largest groups encoded as a bitmask in the nearest-neighbour search.
_BITMASK_GROUPS = 4

# Pairs a task expands or emits per chunk, and distinct pairs it buffers before flushing.
_CHUNK_PAIRS = 1 << 20
_MAX_BUFFERED_PAIRS = 1 << 23


def pack_groups(
    df: DataFrame, group_cols: Sequence[str], segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Collect each group's distinct 32-bit ``item`` values into materialized ``items`` arrays.

    A small group produces one row with a null ``large``. A group of more than ``segment_size`` rows
    is split into segments that share its size rank in ``large``, starting at 0 for the largest.
    Null items are omitted from the arrays, but their groups are retained.
    """
    group_cols = list(group_cols)
    df = df.select(*group_cols, "item")
    items = collect_set("item").alias("items")
    sizes = df.groupBy(*group_cols).count()
    large_groups = stage(
        sizes.filter(col("count") > segment_size).select(*group_cols), "crowded"
    )
    segments = (
        null_safe_join(df, large_groups, group_cols, "left_anti")
        .groupBy(*group_cols)
        .agg(items)
        .select(lit(None).cast("bigint").alias("large"), "items")
    )
    if not large_groups.isEmpty():
        large_items = checkpoint(
            null_safe_join(df, large_groups, group_cols, "left_semi").distinct()
        )
        ranked = add_row_numbers(
            large_items.groupBy(*group_cols).count(),
            [desc("count"), *group_cols],
            "large",
            0,
        )
        segment_id = pmod(xxhash64("item"), ceil(col("count") / segment_size))
        large_segments = (
            large_items.join(ranked, group_cols).groupBy("large", segment_id).agg(items)
        )
        segments = segments.unionByName(large_segments.select("large", "items"))
    return stage(segments, "groups")


def count_item_groups(segments: DataFrame, num_bits: int = 0) -> DataFrame:
    """Count ``groups`` per ``item``, with a ``bits`` mask for the ``num_bits`` largest groups."""
    bit = when(col("large") < num_bits, expr("shiftleft(1L, int(large))")).otherwise(0)
    return (
        segments.select(explode("items").alias("item"), bit.alias("bit"))
        .groupBy("item")
        .agg(count("*").alias("groups"), bit_or("bit").alias("bits"))
    )


def find_frequent_pairs(segments: DataFrame, min_count: int) -> DataFrame:
    """Return the pairs that co-occur in at least ``min_count`` groups.

    Columns: ``item`` < ``other``, ``together``, and per-item ``groups`` and ``other_groups``.
    Fewer than ``min_count`` groups are encoded in the bitmask, so every frequent pair also occurs
    in at least one expanded group.
    """
    num_bits = min(min_count - 1, 63)
    counts = stage(count_item_groups(segments, num_bits), "items")
    pairs = _merge_partial_counts(
        _compute_partial_counts(segments, num_bits, both_orders=False), counts
    )
    return pairs.filter(col("together") >= min_count)


def find_candidate_pairs(
    segments: DataFrame, k: int, tie_breakers: SortOrder
) -> DataFrame:
    """Return pair counts, in both directions, that include every item's top ``k`` neighbours.

    This holds for any metric that increases with ``together`` and, at equal ``together``, follows
    ``tie_breakers``, a sort order over the neighbour's ``item`` and ``groups``. Items with the same
    bitmask that share no other group with a given item co-occur with it equally often, so only the
    first few per bitmask are needed as candidates.
    """
    counts = stage(count_item_groups(segments, _BITMASK_GROUPS), "items")
    set_bits = F.filter(
        lit([1 << position for position in range(_BITMASK_GROUPS)]),
        lambda bit: col("bits").bitwiseAND(bit) != 0,
    )
    item_bits = counts.filter("bits != 0").withColumn("bit", explode(set_bits))
    # One row per bit, with k + 1 items for each of the few distinct bitmasks.
    representatives = (
        get_top_k_rows(item_bits, ["bit", "bits"], tie_breakers, k + 1)
        .groupBy("bit")
        .agg(collect_list("item").alias("other"))
    )
    bitmask_pairs = item_bits.join(broadcast(representatives), "bit").select(
        "item",
        "other",
        array_repeat(lit(0).cast("bigint"), F.size("other")).alias("together"),
    )
    partial_counts = _compute_partial_counts(
        segments, _BITMASK_GROUPS, both_orders=True
    )
    return _merge_partial_counts(
        partial_counts.unionByName(bitmask_pairs), counts
    ).filter("item != other")


def _compute_partial_counts(
    segments: DataFrame, num_bits: int, both_orders: bool
) -> DataFrame:
    """Compute arrays of ``other`` items and their ``together`` counts per task and ``item``."""
    left = col("items").alias("left")
    right = col("items").alias("right")
    small = segments.filter(col("large").isNull() & (F.size("items") > 1)).select(
        left, right
    )
    large = segments.filter(col("large") >= num_bits)
    tiles = (
        large.select("large", left)
        .join(large.select("large", right), "large")
        .drop("large")
    )
    return small.unionByName(
        tiles.repartition(parallelism(segments.sparkSession))
    ).mapInArrow(
        partial(sum_pairs, both_orders=both_orders),
        "item int, other array<int>, together array<bigint>",
    )


def _merge_partial_counts(
    partial_counts: DataFrame, item_counts: DataFrame
) -> DataFrame:
    """Shuffle the partial counts as arrays, sum them per pair, and add the bitmask overlap."""
    shared_bits = bit_count(col("bits").bitwiseAND(col("other_bits")))
    return (
        partial_counts.repartition(parallelism(item_counts.sparkSession), "item")
        .select("item", inline(arrays_zip("other", "together")))
        .groupBy("item", "other")
        .agg(F.sum("together").alias("together"))
        .join(item_counts, "item")
        .join(item_counts.toDF("other", "other_groups", "other_bits"), "other")
        .withColumn("together", col("together") + shared_bits)
        .select("item", "other", "together", "groups", "other_groups")
    )


def sum_pairs(
    batches: Iterator[pa.RecordBatch],
    both_orders: bool,
    chunk_pairs: int = _CHUNK_PAIRS,
    held_pairs: int = _MAX_BUFFERED_PAIRS,
) -> Iterator[pa.RecordBatch]:
    """Count the pairs from a task's ``left`` and ``right`` arrays in bounded memory.

    Each pair is packed into a 64-bit key, so sorting the keys groups them by item and by pair.
    """
    keys = counts = np.empty(0, np.int64)
    for batch in batches:
        for left, right in _generate_pairs(batch["left"], batch["right"], chunk_pairs):
            mask = left != right if both_orders else left < right
            chunk_keys = (left[mask].astype(np.int64) << 32) | right[mask].view(
                np.uint32
            )
            keys, counts = _merge(
                keys, counts, *np.unique(chunk_keys, return_counts=True)
            )
            if len(keys) >= held_pairs:
                yield from _iter_count_batches(keys, counts, chunk_pairs)
                keys = counts = np.empty(0, np.int64)
    yield from _iter_count_batches(keys, counts, chunk_pairs)


def _generate_pairs(
    left: pa.ListArray, right: pa.ListArray, chunk_pairs: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of each row's arrays, in chunks of about ``chunk_pairs``."""
    left_items = left.flatten().to_numpy()
    right_items = right.flatten().to_numpy()
    left_sizes = left.value_lengths().to_numpy()
    right_sizes = right.value_lengths().to_numpy().astype(np.int64)
    fanouts = np.repeat(right_sizes, left_sizes)
    starts = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
    bounds = np.append(
        _find_run_starts(np.cumsum(fanouts) // chunk_pairs), len(fanouts)
    )
    for chunk in map(slice, bounds[:-1], bounds[1:]):
        fanout = fanouts[chunk]
        offsets = np.repeat(starts[chunk] - (np.cumsum(fanout) - fanout), fanout)
        yield np.repeat(left_items[chunk], fanout), right_items[
            np.arange(len(offsets)) + offsets
        ]


def _merge(
    keys: np.ndarray,
    counts: np.ndarray,
    chunk_keys: np.ndarray,
    chunk_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted arrays of unique keys and sum their counts. Mutates ``counts`` in place."""
    indices = np.searchsorted(keys, chunk_keys)
    exists = indices < len(keys)
    exists[exists] = keys[indices[exists]] == chunk_keys[exists]
    counts[indices[exists]] += chunk_counts[exists]
    indices, new = indices[~exists], ~exists
    return np.insert(keys, indices, chunk_keys[new]), np.insert(
        counts, indices, chunk_counts[new]
    )


def _iter_count_batches(
    keys: np.ndarray, counts: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(keys), size):
        # Copy the slice so the last emitted batch does not keep the whole counts array in memory.
        yield _build_count_batch(
            keys[start : start + size], counts[start : start + size].copy()
        )


def _build_count_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    items = (keys >> 32).astype(np.int32)
    run_starts = _find_run_starts(items)
    offsets = np.append(run_starts, len(keys)).astype(np.int32)
    return pa.record_batch(
        {
            "item": items[run_starts],
            "other": pa.ListArray.from_arrays(offsets, keys.astype(np.int32)),
            "together": pa.ListArray.from_arrays(offsets, counts),
        }
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
