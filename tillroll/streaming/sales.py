"""Streaming jobs that maintain sales metrics: product statistics, revenue and top products."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    date_add,
    explode,
    flatten,
    sequence,
)

from tillroll.functions.dates import floor_timestamp
from tillroll.functions.money import sum_money
from tillroll.operators.catalog import avg_price_from_partials, price_partial_aggs
from tillroll.operators.cleaning import (
    filter_valid_dates,
    drop_anonymous_tickets,
    with_narrow_items,
)
from tillroll.operators.lines import build_purchase_lines
from tillroll.operators.ranking import DEFAULT_TOP_K, get_top_products
from tillroll.operators.visits import MAX_DELAY, build_timestamped_sales
from tillroll.operators.windows import trailing_units
from tillroll.session import run_concurrently
from tillroll.sources.stored_tables import (
    AppendTable,
    KeyedTable,
    partition_by_date,
    partition_by_id_range,
    partition_by_timestamp,
)
from tillroll.streaming.retries import deduplicate_retries
from tillroll.streaming.runner import StreamJob
from tillroll.workspace import checkpoint


class ItemStats(StreamJob):
    """Maintain each product's average price, units, income and purchase count.

    Each batch increments the stored totals. A resent ticket adds its lines again but counts as one
    purchase of each product, so ``tickets`` tracks the products already counted for each ticket.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """
            name string, price_sum decimal(38,6), line_count bigint, units bigint,
            income decimal(38,2), times_purchased bigint
        """
        self.table = KeyedTable(spark, f"{folder}/item_stats", schema, ["name"])
        self.tickets = KeyedTable(
            spark,
            f"{folder}/tickets",
            "client bigint, ticket_id string, earlier array<string>, added array<string>",
            ["client", "ticket_id"],
            partition_by_id_range("ticket_id"),
        )

    def transform(self, tickets: DataFrame) -> DataFrame:
        return build_purchase_lines(
            deduplicate_retries(_select_identified_tickets(tickets, "ticket_id"))
        )

    def store(self, batch: DataFrame, version: int) -> None:
        key = self.tickets.key
        existing = self.tickets.read(before=version, keys=batch)
        seen_products = flatten(collect_list(concat("earlier", "added")))
        new_products = array_except(collect_set("name"), seen_products)
        per_ticket = batch.unionByName(existing, allowMissingColumns=True).groupBy(*key)
        self.tickets.merge(
            version,
            per_ticket.agg(seen_products.alias("earlier"), new_products.alias("added")),
        )

        new_purchases = self.tickets.changes(version).select(
            explode("added").alias("name")
        )
        purchase_counts = new_purchases.groupBy("name").agg(
            count("*").alias("times_purchased")
        )
        sales = batch.groupBy("name").agg(
            *price_partial_aggs(),
            F.sum("units").alias("units"),
            sum_money("amount").alias("income"),
        )
        increments = sales.join(purchase_counts, "name", "left").fillna(
            {"times_purchased": 0}
        )
        self.table.add(version, increments)

    def read(self) -> DataFrame:
        totals = self.table.read()
        return totals.select(
            "name", avg_price_from_partials(), "units", "income", "times_purchased"
        )


class HourlyTakings(StreamJob):
    """Aggregate revenue per mall and UTC hour of sale. Tickets may arrive out of order.

    Tickets that have no sale time, or arrive more than ``max_delay`` after it, are quarantined in
    ``set_aside`` with the reason. Lateness is evaluated per ticket. An event-time watermark would
    not work: one till with its clock months ahead would make all other tickets late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: dt.timedelta = MAX_DELAY
    ):
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self.table = KeyedTable(
            spark,
            f"{folder}/takings",
            "mall string, hour_start timestamp, ticket_count bigint, takings decimal(38,2)",
            ["mall", "hour_start"],
            partition_by_timestamp("hour_start"),
        )
        schema = """
            seq bigint, ticket_id string, mall string, date_raw string, loaded_at timestamp,
            amount decimal(38,2), reason string
        """
        self.set_aside = AppendTable(spark, f"{folder}/set_aside", schema)

    def transform(self, tickets: DataFrame) -> DataFrame:
        return deduplicate_retries(build_timestamped_sales(tickets, self.max_delay))

    def store(self, batch: DataFrame, version: int) -> None:
        hour_start = floor_timestamp(col("sold_at"), dt.timedelta(hours=1)).alias(
            "hour_start"
        )
        increments = (
            batch.filter("reason IS NULL")
            .groupBy("mall", hour_start)
            .agg(count("*").alias("ticket_count"), sum_money("amount").alias("takings"))
        )
        run_concurrently(
            self.spark,
            lambda: self.table.add(version, increments),
            lambda: self.set_aside.append(version, batch.filter("reason IS NOT NULL")),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class TrailingTopProducts(StreamJob):
    """Maintain the top ``k`` products by units for the trailing window ending on each trading day.

    Tickets may arrive any number of days late. Only windows that contain a changed day are
    re-ranked, using the stored daily totals.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = 7,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, folder)
        self.window_days = window_days
        self.k = k
        self.daily = KeyedTable(
            spark,
            f"{folder}/daily_totals",
            "purchase_date date, name string, units bigint",
            ["purchase_date", "name"],
            partition_by_date("purchase_date"),
        )
        self.rankings = KeyedTable(
            spark,
            f"{folder}/rankings",
            "end_date date, name string, rank bigint, units bigint",
            ["end_date"],
            partition_by_date("end_date"),
        )

    def transform(self, tickets: DataFrame) -> DataFrame:
        lines = build_purchase_lines(
            filter_valid_dates(
                deduplicate_retries(_select_identified_tickets(tickets, "date_raw"))
            )
        )
        return lines.groupBy(*self.daily.key).agg(F.sum("units").alias("units"))

    def store(self, batch: DataFrame, version: int) -> None:
        self.daily.merge(version, batch)
        max_offset = self.window_days - 1
        daily_totals = checkpoint(
            self.daily.read(keys=_get_affected_days(batch, -max_offset, max_offset))
        )
        window_ends = daily_totals.join(
            _get_affected_days(batch, 0, max_offset), "purchase_date", "left_semi"
        )
        window_totals = checkpoint(
            trailing_units(daily_totals, window_ends, self.window_days)
        )
        self.rankings.merge(
            version, get_top_products(window_totals, ["end_date"], ["units"], self.k)
        )

    def read(self) -> DataFrame:
        return self.rankings.read()


def _select_identified_tickets(tickets: DataFrame, extra_col: str) -> DataFrame:
    """Drop anonymous tickets and select only ``extra_col`` and the fields purchase lines need.

    This minimizes the data that passes through the stateful operators.
    """
    pruned_tickets = with_narrow_items(drop_anonymous_tickets(tickets))
    return pruned_tickets.select("seq", "client", "items", extra_col)


def _get_affected_days(
    changes: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Return the dates from ``start_offset`` to ``end_offset`` days after each changed date.

    The number of distinct dates is small, so the result is safe to broadcast.
    """
    day = col("purchase_date")
    affected_day = explode(
        sequence(date_add(day, start_offset), date_add(day, end_offset))
    )
    return broadcast(
        changes.select(day).distinct().select(affected_day.alias("purchase_date"))
    )
