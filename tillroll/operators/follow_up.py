"""Match requests to follow-up tickets with a forward as-of join on client and time."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, last, lit, struct

from tillroll.functions.dates import elapsed_exceeds, floor_timestamp
from tillroll.operators.clients import filter_by_clients
from tillroll.workspace import checkpoint

FOLLOW_UP_WINDOW = dt.timedelta(hours=168)

_TIME_BUCKET = dt.timedelta(hours=1)


def match_follow_up_tickets(
    requests: DataFrame, arrivals: DataFrame, tolerance: dt.timedelta = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Add ``follower``: the client's first ticket loaded after the request, within ``tolerance``.

    It is a struct of ``loaded_at``, ``seq`` and ``ticket_id``, or null. A range join would pair
    every request of a high-volume card with each of its tickets that week. Instead, requests and
    tickets are unioned and bucketed by hour. Each request matches the next ticket in its own
    bucket, falling back to the client's first ticket in a later bucket.
    """
    ticket = struct("loaded_at", "seq", "ticket_id").alias("ticket")
    ticket_events = filter_by_clients(arrivals, requests).select(
        "client", col("loaded_at").alias("at"), ticket
    )
    request_events = requests.select(
        "client", col("requested_at").alias("at"), lit(True).alias("asked")
    )
    timeline = checkpoint(
        ticket_events.unionByName(
            request_events.filter("client IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("client", "at")
        .agg(F.min("ticket").alias("ticket"), F.max("asked").alias("asked"))
        .withColumn("slot", floor_timestamp(col("at"), _TIME_BUCKET))
    )
    next_bucket_tickets = (
        timeline.groupBy("client", "slot")
        .agg(F.min("ticket").alias("ticket"))
        .select(
            "client", "slot", _next_ticket(["client"], "slot").alias("in_later_slot")
        )
    )
    follow_up = coalesce("in_slot", "in_later_slot")
    matches = (
        timeline.withColumn("in_slot", _next_ticket(["client", "slot"], "at"))
        .filter("asked")
        .join(next_bucket_tickets, ["client", "slot"])
        .filter(~elapsed_exceeds(col("at"), follow_up["loaded_at"], tolerance))
        .select("client", col("at").alias("requested_at"), follow_up.alias("follower"))
    )
    return requests.join(matches, ["client", "requested_at"], "left")


def _next_ticket(partition_cols: list[str], time_col: str) -> Column:
    descending_window = Window.partitionBy(*partition_cols).orderBy(desc(time_col))
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return last("ticket", ignorenulls=True).over(lookahead_window)
