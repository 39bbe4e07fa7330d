"""Incremental jobs that merge new tickets into stored tables instead of recomputing them.

Runs are numbered from 1. Each merge is committed atomically under its run number, so a failed run
leaves the table unchanged and rerunning a completed one is idempotent.
"""

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillroll import schemas
from tillroll.operators.catalog import (
    compute_average_price,
    get_item_ids_by_name,
    build_new_catalog_entries,
)
from tillroll.operators.cleaning import (
    filter_valid_dates,
    undated_tickets,
    with_narrow_items,
)
from tillroll.operators.joins import join_lookup
from tillroll.operators.lines import build_purchase_lines
from tillroll.operators.sales import compute_daily_product_totals
from tillroll.operators.versions import get_newer_versions, deduplicate_by_seq
from tillroll.plans.exports import export_tables
from tillroll.session import run_concurrently
from tillroll.sources.stored_tables import (
    AppendTable,
    KeyedTable,
    partition_by_date,
    partition_by_id_range,
)
from tillroll.workspace import checkpoint, save, short_lived_stages, stage


class PurchaseHistory:
    """Stored purchase lines for the latest version of each ticket.

    Each merged ticket also has a marker row with a null name that records the applied ``seq``.
    For a voided ticket this acts as a tombstone, so a late-arriving older version cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = f"{schemas.PURCHASE_LINES_SCHEMA}, seq bigint"
        self.table = KeyedTable(
            spark,
            f"{folder}/lines",
            schema,
            ["ticket_id"],
            partition_by_id_range("ticket_id"),
        )

    def create(self, lines: DataFrame) -> None:
        """Seed the history with ``lines`` if it does not exist. Any merged version supersedes them."""
        self.table.create(lines.withColumn("seq", lit(None).cast("bigint")))

    @short_lived_stages()
    def merge(self, tickets: DataFrame) -> None:
        """Upsert new, resent, revised and voided tickets. Quarantine those without a valid date."""
        run_id = (self.table.latest_version() or 0) + 1
        stored_lines = self.table.read(keys=tickets)
        newer_versions = stage(
            get_newer_versions(with_narrow_items(tickets), stored_lines), "versions"
        )
        save(
            undated_tickets(newer_versions),
            f"{self.folder}/undated_tickets/run={run_id}",
        )
        lines = build_purchase_lines(filter_valid_dates(newer_versions)).select(
            *schemas.LINE_COLUMNS
        )
        version_markers = newer_versions.select("ticket_id", "seq")
        self.table.merge(
            run_id, lines.unionByName(version_markers, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        """Return the current purchase lines, excluding version markers."""
        return (
            self.table.read_mostly_unchanged()
            .filter(col("name").isNotNull())
            .drop("seq")
        )


class StoredCatalog:
    """A product catalog whose ids and names are immutable once assigned."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "item_id bigint, name string, avg_price double, status string"
        self.table = KeyedTable(spark, f"{folder}/catalog", schema, ["item_id"])

    def create(self, entries: DataFrame) -> None:
        """Seed the catalog with saved ids and names if it does not exist."""
        default_columns = {
            "avg_price": lit(None).cast("double"),
            "status": lit("unsold"),
        }
        self.table.create(entries.withColumns(default_columns))

    @short_lived_stages()
    def merge(self, run_id: int, tickets: DataFrame) -> None:
        """Recompute all prices from this run's tickets and assign the next ids to new products.

        ``status`` marks each product as ``new``, ``sold`` or ``unsold`` in this run.
        """
        if self.table.has_version(run_id):
            return
        stored_entries = self.table.read()
        prices = checkpoint(compute_average_price(build_purchase_lines(tickets)))
        status = when(col("avg_price").isNull(), "unsold").otherwise("sold")
        updated_entries = stored_entries.select("item_id", "name").join(
            prices, "name", "left"
        )
        new_entries = build_new_catalog_entries(prices, stored_entries).withColumn(
            "status", lit("new")
        )
        self.table.merge(
            run_id,
            updated_entries.withColumn("status", status).unionByName(new_entries),
        )

    def read(self) -> DataFrame:
        """Return the current catalog entries."""
        return self.table.read()


class StoredCounts:
    """The interaction matrix used for training, updated incrementally.

    A ledger records the key of every ticket and product already counted. This deduplicates tickets
    resent in later runs without rereading old tickets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = "client bigint, item_id bigint, purchases bigint"
        self.table = KeyedTable(
            spark,
            f"{folder}/counts",
            schema,
            ["client", "item_id"],
            partition_by_id_range("client"),
        )
        ledger_schema = "client bigint, item_id bigint, ticket_id string"
        self.ledger = AppendTable(
            spark, f"{folder}/ledger", ledger_schema, partition_by_id_range("ticket_id")
        )

    def create(self, counts: DataFrame) -> None:
        """Seed the table with saved counts if it does not exist."""
        self.table.create(counts)

    @short_lived_stages()
    def merge(self, run_id: int, tickets: DataFrame, catalog: DataFrame) -> None:
        """Count this run's tickets. Products missing from ``catalog`` are reported and skipped."""
        if self.table.has_version(run_id):
            return
        dedup_key = ["client", "item_id", "ticket_id"]
        lines = join_lookup(
            build_purchase_lines(tickets), get_item_ids_by_name(catalog), "name", "left"
        )
        unmatched_products = (
            lines.filter("item_id IS NULL")
            .groupBy("name")
            .agg(count("*").alias("lines"))
        )
        counted_keys = self.ledger.read(near=tickets)
        new_keys = (
            lines.select(*dedup_key)
            .dropna()
            .distinct()
            .join(counted_keys, dedup_key, "left_anti")
        )
        run_concurrently(
            tickets.sparkSession,
            lambda: save(
                unmatched_products, f"{self.folder}/unlisted_products/run={run_id}"
            ),
            lambda: self.ledger.append(run_id, new_keys),
        )
        self.table.add(
            run_id, self._added(run_id).withColumnRenamed("added", "purchases")
        )

    def export(self) -> None:
        """Write the matrix to ``counts_text`` as ``client item_id count`` lines."""
        export_tables({"counts_text": self.table.read()}, self.folder)

    def read(self) -> DataFrame:
        """Return the current counts, with the latest run's increment in ``added``."""
        increments = self._added(self.table.latest_version() or 0)
        return (
            self.table.read()
            .join(increments, self.table.key, "left")
            .fillna({"added": 0})
        )

    def _added(self, run_id: int) -> DataFrame:
        return (
            self.ledger.appended(run_id)
            .groupBy(*self.table.key)
            .agg(count("*").alias("added"))
        )


class DailyTotals:
    """Stored totals per day and product. Late-arriving tickets count toward their purchase date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = """
            purchase_date date, name string, line_count bigint, units bigint, income decimal(38,2)
        """
        self.table = KeyedTable(
            spark,
            f"{folder}/daily_totals",
            schema,
            ["purchase_date", "name"],
            partition_by_date("purchase_date"),
        )

    def refresh(
        self, tickets: DataFrame, boundaries: Sequence[dt.datetime | None]
    ) -> None:
        """Merge one run per ``loaded_at`` interval between ``boundaries``; None means unbounded.

        Completed runs are skipped, so a later call may repeat the boundaries and append more. A
        retried delivery has the same arrival time as its original, so both fall in the same run.
        """
        loaded_at = col("loaded_at")
        for run_id, (start, end) in enumerate(pairwise(boundaries), start=1):
            batch = tickets if start is None else tickets.filter(loaded_at >= start)
            batch = batch if end is None else batch.filter(loaded_at < end)
            self.merge(run_id, batch)

    @short_lived_stages()
    def merge(self, run_id: int, tickets: DataFrame) -> None:
        """Add a batch, which must not overlap other runs. Quarantine tickets without a valid date."""
        if self.table.has_version(run_id):
            return
        undated = deduplicate_by_seq(undated_tickets(tickets))
        dated = deduplicate_by_seq(filter_valid_dates(with_narrow_items(tickets)))
        save(undated, f"{self.folder}/undated_tickets/run={run_id}")
        self.table.add(
            run_id, compute_daily_product_totals(build_purchase_lines(dated))
        )

    def read(self) -> DataFrame:
        """Return the current daily totals."""
        return self.table.read()


def merge_delivery(tickets: DataFrame, folder: str, run_id: int) -> None:
    """Merge one batch of tickets into all four tables, each in its own subfolder of ``folder``.

    The catalog is merged before the counts, so new products are counted under their new ids.
    Batches must be split by arrival time, or the daily totals would double-count retries.
    """
    spark = tickets.sparkSession
    catalog = StoredCatalog(spark, f"{folder}/catalog")
    catalog.merge(run_id, tickets)
    run_concurrently(
        spark,
        lambda: StoredCounts(spark, f"{folder}/counts").merge(
            run_id, tickets, catalog.read()
        ),
        lambda: PurchaseHistory(spark, f"{folder}/history").merge(tickets),
        lambda: DailyTotals(spark, f"{folder}/totals").merge(run_id, tickets),
    )
