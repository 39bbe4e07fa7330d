"""Parse sale timestamps and sessionize tickets into visits per client and mall."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillroll.functions.dates import (
    elapsed_exceeds,
    parse_sale_timestamp,
    floor_timestamp,
)
from tillroll.functions.money import sum_money, sum_ticket_amount

MAX_DELAY = dt.timedelta(hours=48)
VISIT_GAP = dt.timedelta(minutes=30)

VISITOR_KEY = ("client", "mall")


def build_timestamped_sales(
    tickets: DataFrame, max_delay: dt.timedelta = MAX_DELAY
) -> DataFrame:
    """Replace each ticket's items with their total ``amount``, and add ``sold_at``.

    ``reason`` is ``undated`` if the timestamp is missing or invalid, ``late`` if the ticket was
    loaded more than ``max_delay`` after the sale, and null otherwise.
    """
    sold_at = col("sold_at")
    is_late = elapsed_exceeds(sold_at, col("loaded_at"), max_delay)
    return (
        tickets.withColumn("sold_at", parse_sale_timestamp(col("date_raw")))
        .withColumn("amount", sum_ticket_amount(col("items")))
        .withColumn("reason", when(sold_at.isNull(), "undated").when(is_late, "late"))
        .drop("items")
    )


def aggregate_partial_visits(
    sales: DataFrame, gap: dt.timedelta = VISIT_GAP
) -> DataFrame:
    """Pre-aggregate timestamped sales per visitor and time bucket of length ``gap``.

    A bucket cannot span two visits. Even a very active visitor yields at most one row per bucket.
    """
    return (
        sales.groupBy(*VISITOR_KEY, floor_timestamp(col("sold_at"), gap).alias("slot"))
        .agg(
            F.min("sold_at").alias("first_at"),
            F.max("sold_at").alias("last_at"),
            count("*").alias("ticket_count"),
            sum_money("amount").alias("amount"),
        )
        .drop("slot")
    )


def merge_visits(partial_visits: DataFrame, gap: dt.timedelta = VISIT_GAP) -> DataFrame:
    """Merge each visitor's full or partial visits that overlap or are at most ``gap`` apart."""
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = elapsed_exceeds(previous_end, col("first_at"), gap)
    return (
        partial_visits.withColumn("visit", count_if(is_new_visit).over(visitor_window))
        .groupBy(*VISITOR_KEY, "visit")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("ticket_count").alias("ticket_count"),
            sum_money("amount").alias("amount"),
        )
        .drop("visit")
    )
