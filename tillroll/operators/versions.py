"""Ticket deduplication. A retry duplicates a row; a revision has the same key and a higher seq."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillroll.operators.ranking import get_top_k_rows


def deduplicate_by_seq(tickets: DataFrame) -> DataFrame:
    """Drop duplicates caused by retries, keeping one row per ``seq``."""
    return tickets.dropDuplicates(["seq"])


def get_latest_versions(tickets: DataFrame) -> DataFrame:
    """Return the version with the highest ``seq`` for each ticket."""
    return get_top_k_rows(tickets, ["ticket_id"], [desc("seq")], k=1).drop("rank")


def get_newer_versions(tickets: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each ticket's latest version unless ``applied`` has an equal or higher ``seq``."""
    applied_by_ticket = applied.filter(col("seq").isNotNull()).groupBy("ticket_id")
    return (
        get_latest_versions(tickets)
        .join(
            applied_by_ticket.agg(F.max("seq").alias("_applied")), "ticket_id", "left"
        )
        .filter(col("_applied").isNull() | (col("seq") > col("_applied")))
        .drop("_applied")
    )
