"""Global row numbers, running totals and forward fills.

An unpartitioned window would run in a single task. Instead, rows are range-partitioned, each
partition is scanned independently, and the prefix from preceding partitions is computed from one
summary row per partition. Range bounds are sampled, so the partitioned data is checkpointed: a
retried task must see the same ranges that the summaries were computed from.

``order`` must uniquely identify each row, because tied rows cannot be split across partitions.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillroll.workspace import checkpoint

SortOrder = Sequence[Column | str]

_RANGE_ID_COL = "_range"

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order, beginning at ``start``."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned = _checkpoint_with_range_id(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(output_col, position)
    )
    prefixes = _compute_range_prefixes(
        partitioned, {output_col: count("*")}, operator.add, start
    )
    return partitioned.withColumn(
        output_col, col(output_col) + prefixes[output_col]
    ).drop(_RANGE_ID_COL)


def add_running_totals(df: DataFrame, order: SortOrder, **values: Column) -> DataFrame:
    """Add an inclusive cumulative sum for each keyword argument, named after the keyword."""
    partitioned = _checkpoint_with_range_id(df.repartitionByRange(*order))
    sums = {name: F.sum(value) for name, value in values.items()}
    prefixes = _compute_range_prefixes(partitioned, sums, operator.add, 0)
    totals = {
        name: sums[name].over(_cumulative_range_window(order)) + prefixes[name]
        for name in values
    }
    return partitioned.withColumns(totals).drop(_RANGE_ID_COL)


def forward_fill(
    df: DataFrame, order: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add the last non-null ``input_col`` value at or before each row, in ascending order."""
    partitioned = _checkpoint_with_range_id(df.repartitionByRange(*order))
    last_non_null = max_by(input_col, when(col(input_col).isNotNull(), struct(*order)))
    prefixes = _compute_range_prefixes(
        partitioned, {output_col: last_non_null}, lambda _, x: x, None
    )
    local_fill = last(input_col, ignorenulls=True).over(_cumulative_range_window(order))
    return partitioned.withColumn(
        output_col, coalesce(local_fill, prefixes[output_col])
    ).drop(_RANGE_ID_COL)


def _checkpoint_with_range_id(partitioned: DataFrame) -> DataFrame:
    return checkpoint(partitioned.withColumn(_RANGE_ID_COL, spark_partition_id()))


def _cumulative_range_window(order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(_RANGE_ID_COL)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _compute_range_prefixes(
    partitioned: DataFrame,
    aggs: Mapping[str, Column],
    combine: Callable[[Any, Any], Any],
    initial: Any,
) -> dict[str, Column]:
    """Return one column per aggregate, holding its value combined over all preceding ranges."""
    per_range = partitioned.groupBy(_RANGE_ID_COL).agg(
        *(agg.alias(n) for n, agg in aggs.items())
    )
    # Collect one row per shuffle partition, regardless of table size. A single range needs none.
    summary_rows = per_range.collect() if partitioned.rdd.getNumPartitions() > 1 else []
    summary_by_range = {row[_RANGE_ID_COL]: row.asDict() for row in summary_rows}
    prefix_cols = {}
    for name in aggs:
        prefixes = [initial]
        for range_id in range(max(summary_by_range, default=0)):
            value = summary_by_range.get(range_id, {}).get(name)
            prefixes.append(
                prefixes[-1] if value is None else combine(prefixes[-1], value)
            )
        prefix_cols[name] = get(lit(prefixes), _RANGE_ID_COL).cast(
            per_range.schema[name].dataType
        )
    return prefix_cols
