"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from tillroll.functions.money import MONEY_TYPE

# A theta sketch keeps the 2**13 lowest hashes of a set. It is exact up to that size, has a standard
# error of 1.1% beyond it, and is unaffected by input order or duplicates.
_LG_NOMINAL_ENTRIES = 13

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# Frequent-item sketches are pre-merged in this many groups to avoid merging all in one task.
_MERGE_GROUPS = 256


def _approx_distinct_count(value: Column | str) -> Column:
    return theta_sketch_estimate(theta_sketch_agg(value, _LG_NOMINAL_ENTRIES))


def estimate_product_reach(lines: DataFrame) -> DataFrame:
    """Estimate distinct clients and tickets per product, alongside its exact line count."""
    keyed_lines = lines.select(
        "name", "client", xxhash64("client", "ticket_id").alias("ticket")
    )
    return keyed_lines.groupBy("name").agg(
        count("*").alias("line_count"),
        _approx_distinct_count("client").alias("client_estimate"),
        _approx_distinct_count("ticket").alias("ticket_estimate"),
    )


def build_daily_client_sketches(lines: DataFrame) -> DataFrame:
    """Build one client sketch of at most 64 KiB per mall and day, mergeable over any window."""
    sketch = theta_sketch_agg("client", _LG_NOMINAL_ENTRIES).alias("clients")
    return lines.groupBy("mall", "purchase_date").agg(sketch)


def estimate_trailing_clients(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Estimate each mall's distinct clients over trailing windows ending on each trading day."""
    date_window = Window.partitionBy("mall").orderBy(unix_date("purchase_date"))
    union = theta_union_agg("clients", _LG_NOMINAL_ENTRIES)
    estimates = [
        theta_sketch_estimate(union.over(date_window.rangeBetween(1 - n, 0)))
        for n in window_days
    ]
    estimates_by_length = map_from_arrays(lit(list(window_days)), array(*estimates))
    return sketches.withColumn("by_length", estimates_by_length).select(
        "mall",
        col("purchase_date").alias("end_date"),
        explode("by_length").alias("window_days", "client_estimate"),
    )


def estimate_basket_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of ticket totals per mall, alongside its exact ticket count."""
    totals = lines.groupBy("mall", "client", "ticket_id").agg(
        F.sum("amount").alias("total")
    )
    quantiles = percentile_approx(
        "total", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    quantiles_by_pct = map_from_arrays(lit(list(percentiles)), quantiles)
    return (
        totals.groupBy("mall")
        .agg(count("*").alias("ticket_count"), quantiles_by_pct.alias("by_percent"))
        .select("mall", "ticket_count", explode("by_percent").alias("pct", "total"))
        .select(
            "mall",
            "pct",
            "ticket_count",
            col("total").cast(MONEY_TYPE).alias("ticket_total"),
        )
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all products with at least ``min_share`` of the lines, and none below half of that.

    A frequent-items sketch that tracks m products has a count error of at most 3.5 / m of all
    lines, regardless of input order. It is sized to keep the error under a quarter of
    ``min_share``, and the reporting threshold is three quarters of ``min_share``.
    """
    max_tracked = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    partial_sketches = lines.groupBy(
        pmod(spark_partition_id(), _MERGE_GROUPS).alias("group")
    ).agg(
        expr(f"approx_top_k_accumulate(name, {max_tracked})").alias("sketch"),
        count("*").alias("lines"),
    )
    top_products = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(top_products.alias("leaders"), F.sum("lines").alias("total_lines"))
        .select(inline("leaders").alias("name", "line_estimate"), "total_lines")
        .filter(col("line_estimate") >= 0.75 * min_share * col("total_lines"))
    )
