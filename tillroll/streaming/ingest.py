"""Streaming ingestion of purchase lines from dump files and of each ticket's latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from tillroll import schemas
from tillroll.functions.money import sum_ticket_amount
from tillroll.operators import cleaning
from tillroll.operators.lines import build_purchase_lines
from tillroll.session import run_concurrently, get_small_file_defaults
from tillroll.sources import dump
from tillroll.sources.stored_tables import (
    AppendTable,
    KeyedTable,
    partition_by_id_range,
)
from tillroll.streaming.retries import deduplicate_retries
from tillroll.streaming.runner import Feed, StreamJob


def watch_dump(spark: SparkSession, feed: Feed) -> DataFrame:
    """Create the input stream for :class:`DumpIngest`. Files must be added atomically."""
    return dump.scan_lines(feed.reader(spark), feed.folder)


class DumpIngest(StreamJob):
    """Append the purchase lines of each dump file to a table exactly once.

    Malformed documents and tickets without a valid date go to ``rejects``, with the reason. An
    unterminated document produces one row for each ``part`` of its text.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        item_fields: dump.ItemFields = schemas.ITEM_FIELDS,
    ):
        super().__init__(spark, folder)
        self.item_fields = item_fields
        self.lines = AppendTable(
            spark, f"{folder}/lines", f"file string, {schemas.PURCHASE_LINES_SCHEMA}"
        )
        rejects_schema = (
            "file string, doc_no bigint, reason string, text string, part int"
        )
        self.rejects = AppendTable(spark, f"{folder}/rejects", rejects_schema)

    def reading_defaults(self) -> dict[str, str]:
        return get_small_file_defaults(self.spark)

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def prepare(self, batch: DataFrame) -> DataFrame:
        return dump.parse_lines(batch, self.item_fields)

    def store(self, batch: DataFrame, version: int) -> None:
        documents = dump.assemble_documents(batch, self.item_fields)
        lines = build_purchase_lines(
            cleaning.filter_valid_dates(dump.get_valid_tickets(documents))
        )
        ticket = struct("ticket_id", "mall", "date_raw", "client", "items")
        rejects = cleaning.undated_tickets(documents).withColumns(
            {
                "reason": when(col("broken"), "broken").otherwise("undated"),
                "text": coalesce("text", to_json(ticket)),
            }
        )
        run_concurrently(
            self.spark,
            lambda: self.lines.append(version, lines),
            lambda: self.rejects.append(version, rejects),
        )

    def read(self) -> DataFrame:
        return self.lines.read()


class LatestTickets(StreamJob):
    """Upsert the version of each ticket with the highest ``seq``, regardless of arrival order.

    No cleaning is applied: anonymous and voided tickets are kept. ``versions`` counts distinct
    ``seq`` values.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """
            ticket_id string, seq bigint, client bigint, mall string, date_raw string,
            item_count bigint, amount decimal(38,2), versions bigint
        """
        self.table = KeyedTable(
            spark,
            f"{folder}/tickets",
            schema,
            ["ticket_id"],
            partition_by_id_range("ticket_id"),
        )

    def transform(self, tickets: DataFrame) -> DataFrame:
        summary = struct(
            "seq",
            "client",
            "mall",
            "date_raw",
            coalesce(array_size("items"), lit(0)).alias("item_count"),
            sum_ticket_amount(col("items")).alias("amount"),
        )
        return (
            deduplicate_retries(
                tickets.select("ticket_id", "seq", summary.alias("summary"))
            )
            .groupBy("ticket_id")
            .agg(max_by("summary", "seq").alias("latest"), count("*").alias("versions"))
            .select("ticket_id", "latest.*", "versions")
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.table.merge(version, batch)

    def read(self) -> DataFrame:
        return self.table.read()
