"""Streaming job that keeps training counts consistent with each ticket's latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, max_by, struct

from tillroll.operators.lines import with_ticket_products
from tillroll.session import run_concurrently
from tillroll.sources.stored_tables import (
    KeyedTable,
    SummedTable,
    partition_by_id_range,
)
from tillroll.streaming.runner import StreamJob


class InteractionCounts(StreamJob):
    """Maintain ``purchases`` per client and product name, retracting superseded ticket versions.

    A stateful aggregation selects each ticket's latest version. ``tickets`` stores the ticket's
    current contribution, and the delta between the two is added to ``counts``.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tickets = KeyedTable(
            spark,
            f"{folder}/tickets",
            "ticket_id string, client bigint, products array<string>",
            ["ticket_id"],
            partition_by_id_range("ticket_id"),
        )
        self.counts = SummedTable(
            spark,
            f"{folder}/counts",
            "client bigint, name string, purchases bigint",
            "purchases",
            partition_by_id_range("client"),
        )

    def transform(self, tickets: DataFrame) -> DataFrame:
        return (
            with_ticket_products(tickets)
            .groupBy("ticket_id")
            .agg(max_by(struct("client", "products"), "seq").alias("latest"))
            .select("ticket_id", "latest.*")
        )

    def store(self, batch: DataFrame, version: int) -> None:
        previous_tickets = self.tickets.read(before=version, keys=batch)
        deltas = (
            batch.withColumn("sign", lit(1))
            .unionByName(previous_tickets.withColumn("sign", lit(-1)))
            .select("client", explode("products").alias("name"), "sign")
            .groupBy("client", "name")
            .agg(F.sum("sign").alias("purchases"))
            .filter("purchases != 0")
        )
        run_concurrently(
            self.spark,
            lambda: self.counts.add(version, deltas),
            lambda: self.tickets.merge(version, batch),
        )

    def read(self) -> DataFrame:
        return self.counts.read()
