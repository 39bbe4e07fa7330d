"""Exact medians computed from value counts.

Prices in cents and intervals in days have low cardinality, so a group's histogram stays small
regardless of its row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_cumulative_count(
    histogram: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Add the cumulative and total ``count`` per group, as required by :func:`lower_median`.

    Rows with a null ``value_col`` are retained but not counted.
    """
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("count")))
    window = Window.partitionBy(group_col)
    return histogram.withColumns(
        {
            "_so_far": non_null_count.over(window.orderBy(value_col)),
            "_in_all": non_null_count.over(window),
        }
    )


def lower_median(value_col: str) -> Column:
    """Aggregate a group to its lower median: position ceil(n / 2) of its n ascending values."""
    return F.min(when(col("_so_far") * 2 >= col("_in_all"), col(value_col)))
