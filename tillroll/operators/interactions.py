"""The sparse client-by-product interaction matrix: ticket counts per client and product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillroll.functions.money import sum_money
from tillroll.operators.catalog import assign_item_ids, get_item_ids_by_name
from tillroll.operators.joins import join_lookup
from tillroll.workspace import checkpoint, stage


def ticket_items(lines: DataFrame) -> DataFrame:
    """Sum units and amounts per ticket and product, keeping zero and negative totals."""
    return lines.groupBy("client", "ticket_id", "name").agg(
        F.sum("units").alias("units"), sum_money("amount").alias("amount")
    )


def encode_items(item_totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace names with catalog ids and drop the ticket key, keeping the ticket-product grain.

    Products missing from the catalog are dropped.
    """
    encoded_items = join_lookup(item_totals, get_item_ids_by_name(catalog), "name")
    return encoded_items.select("client", "item_id", "units", "amount")


def interactions(encoded_items: DataFrame) -> DataFrame:
    """Count ``purchases`` (tickets, not units) per client and product id."""
    return encoded_items.groupBy("client", "item_id").agg(count("*").alias("purchases"))


def count_purchases(lines: DataFrame, product_col: str = "name") -> DataFrame:
    """Count ``purchases`` per client and product directly from purchase lines."""
    ticket_products = lines.select("client", "ticket_id", product_col).distinct()
    return ticket_products.groupBy("client", product_col).agg(
        count("*").alias("purchases")
    )


def build_catalog_and_counts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a product catalog from the lines and count ``purchases`` per client and catalog id.

    Names are replaced with ids before counting to reduce shuffle size.
    """
    catalog = stage(assign_item_ids(lines.select("name").distinct()), "catalog")
    return catalog, count_purchases(lines.join(catalog, "name"), "item_id")


def aggregate_parsed_counts(parsed: DataFrame) -> DataFrame:
    """Sum duplicate client-product pairs in a parsed count file, keeping only positive totals."""
    return (
        parsed.filter("well_formed")
        .groupBy("client", "item_id")
        .agg(F.sum("purchases").alias("purchases"))
        .filter(col("purchases") > 0)
    )


def _min_max_aggs(column: str) -> list[Column]:
    return [F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}")]


def id_ranges(counts: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum client and product ids."""
    return counts.agg(*_min_max_aggs("client"), *_min_max_aggs("item_id"))


def profile_interactions(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a one-row profile of a parsed count file.

    It reports line counts, id ranges, cardinalities and the number of products not in the catalog.
    The file is scanned once to count lines per client and per product. Both keys are null on
    malformed lines, so these aggregate into one null-keyed row in each grouping set.
    """
    line_counts = checkpoint(
        parsed.groupingSets([["client"], ["item_id"]], "client", "item_id").agg(
            count("*").alias("lines")
        )
    )
    client = col("client")
    item_id = col("item_id")
    valid_count = F.sum(when(client.isNotNull(), col("lines")))
    malformed_count = F.max(when(client.isNull() & item_id.isNull(), col("lines")))
    unmatched_items = line_counts.filter(item_id.isNotNull()).join(
        catalog, "item_id", "left_anti"
    )
    return line_counts.agg(
        coalesce(valid_count, lit(0)).alias("good_lines"),
        coalesce(malformed_count, lit(0)).alias("bad_lines"),
        *_min_max_aggs("client"),
        *_min_max_aggs("item_id"),
        count(client).alias("client_count"),
        count(item_id).alias("product_count"),
    ).withColumn("unnamed_products", unmatched_items.agg(count("*")).scalar())
