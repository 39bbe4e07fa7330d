"""Streaming jobs for client activity: visits, and tickets that follow recommendation requests."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from tillroll.functions.dates import elapsed_exceeds, add_duration
from tillroll.operators import visits
from tillroll.operators.cleaning import drop_anonymous_tickets
from tillroll.operators.follow_up import FOLLOW_UP_WINDOW, match_follow_up_tickets
from tillroll.operators.visits import MAX_DELAY, VISIT_GAP, VISITOR_KEY
from tillroll.sources.stored_tables import (
    AppendTable,
    KeyedTable,
    partition_by_timestamp,
)
from tillroll.streaming.retries import deduplicate_retries
from tillroll.streaming.runner import StreamJob
from tillroll.workspace import checkpoint, stage


class ClientVisits(StreamJob):
    """Sessionize tickets into visits per client and mall. Tickets may arrive out of order.

    A visit ends when more than ``gap`` passes without a ticket. Visits are written immediately and
    updated later, since a late ticket can extend one or merge two. Spark's session windows would
    emit each visit only after the watermark passes it, and would never emit the final ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: dt.timedelta = VISIT_GAP,
        max_delay: dt.timedelta = MAX_DELAY,
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.max_delay = max_delay
        schema = """
            client bigint, mall string, first_at timestamp, last_at timestamp,
            ticket_count bigint, amount decimal(38,2)
        """
        self.table = KeyedTable(
            spark,
            f"{folder}/visits",
            schema,
            [*VISITOR_KEY, "last_at"],
            partition_by_timestamp("last_at"),
        )

    def transform(self, tickets: DataFrame) -> DataFrame:
        sales = visits.build_timestamped_sales(
            tickets.dropna(subset=list(VISITOR_KEY)), self.max_delay
        )
        valid_sales = sales.filter("reason IS NULL")
        return deduplicate_retries(valid_sales.drop("reason", "date_raw", "ticket_id"))

    def store(self, batch: DataFrame, version: int) -> None:
        range_aggs = F.min("sold_at").alias("earliest"), F.max("sold_at").alias(
            "latest"
        )
        time_ranges = stage(batch.groupBy(*VISITOR_KEY).agg(*range_aggs), "spans")
        lower_bounds = time_ranges.select(
            add_duration(col("earliest"), -self.gap).alias("last_at")
        )
        affected_visits = checkpoint(
            self.table.read_onwards(lower_bounds, before=version)
            .join(time_ranges, list(VISITOR_KEY))
            .filter(~elapsed_exceeds(col("last_at"), col("earliest"), self.gap))
            .filter(~elapsed_exceeds(col("latest"), col("first_at"), self.gap))
            .select(*self.table.columns)
        )
        partial_visits = affected_visits.unionByName(
            visits.aggregate_partial_visits(batch, self.gap)
        )
        # The key includes the visit's end time, which can change, so delete the old keys.
        self.table.merge(
            version,
            visits.merge_visits(partial_visits, self.gap),
            clear=affected_visits,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class RequestFollowUp(StreamJob):
    """Track whether each request is followed by a ticket from its client ``within`` a time window.

    An outcome is written as soon as the request is seen, and updated when a matching ticket
    arrives. Either stream may lag the other by any amount.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within: dt.timedelta = FOLLOW_UP_WINDOW
    ):
        super().__init__(spark, folder)
        self.within = within
        self.arrivals = AppendTable(
            spark,
            f"{folder}/arrivals",
            "client bigint, loaded_at timestamp, seq bigint, ticket_id string",
            partition_by_timestamp("loaded_at"),
        )
        schema = """
            request_id bigint, client bigint, requested_at timestamp,
            follower struct<loaded_at: timestamp, seq: bigint, ticket_id: string>
        """
        self.outcomes = KeyedTable(
            spark,
            f"{folder}/outcomes",
            schema,
            ["requested_at", "request_id"],
            partition_by_timestamp("requested_at"),
        )

    def transform(self, requests: DataFrame, tickets: DataFrame) -> DataFrame:
        arrivals = drop_anonymous_tickets(tickets).select(*self.arrivals.columns)
        request_events = requests.select("request_id", "client", "requested_at")
        return request_events.unionByName(arrivals, allowMissingColumns=True)

    def store(self, batch: DataFrame, version: int) -> None:
        self.arrivals.append(version, batch.filter("request_id IS NULL"))

        # Lower time bounds for the stored requests and tickets that this batch can match.
        lower_bounds = batch.agg(
            add_duration(F.min("loaded_at"), -self.within).alias("requested_at"),
            F.min(coalesce("loaded_at", "requested_at")).alias("loaded_at"),
        )
        request_cutoff, arrival_cutoff = (
            lower_bounds.select(name).dropna() for name in lower_bounds.columns
        )
        open_requests = (
            self.outcomes.read_onwards(request_cutoff, before=version)
            .filter(col("requested_at") >= request_cutoff.scalar())
            .withColumnRenamed("follower", "stored")
        )
        new_requests = batch.filter("request_id IS NOT NULL").select(
            "request_id", "client", "requested_at", lit(True).alias("new")
        )
        arrivals = self.arrivals.read(near=arrival_cutoff, onwards=True)
        outcomes = match_follow_up_tickets(
            checkpoint(
                new_requests.unionByName(open_requests, allowMissingColumns=True)
            ),
            arrivals.filter(col("loaded_at") >= arrival_cutoff.scalar()),
            self.within,
        ).withColumn("follower", least("follower", "stored"))
        self.outcomes.merge(
            version, outcomes.filter("new OR NOT (follower <=> stored)")
        )

    def read(self) -> DataFrame:
        return self.outcomes.read().select(
            "request_id",
            col("follower").isNotNull().alias("followed"),
            "follower.ticket_id",
            "follower.loaded_at",
        )
