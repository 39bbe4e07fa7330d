"""Flatten tickets into purchase lines, one row per item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    expr,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from tillroll.functions import money
from tillroll.functions.dates import DayWindow
from tillroll.functions.text import product_name
from tillroll.operators import cleaning
from tillroll.schemas import ITEM_FIELDS


def flatten_items(tickets: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode items into uncleaned rows with their ticket's columns and a 1-based ``item_no``.

    With ``keep_empty``, a ticket without items produces one row with ``item_no`` 0.
    """
    explode = posexplode_outer if keep_empty else posexplode
    ticket_cols = [column for column in tickets.columns if column != "items"]
    exploded_items = explode(cleaning.select_item_fields(ITEM_FIELDS)).alias(
        "_index", "_item"
    )
    item_no = expr("coalesce(_index + 1L, 0) AS item_no")
    return tickets.select(*ticket_cols, exploded_items).select(
        *ticket_cols, item_no, "_item.*"
    )


def normalize_item_name(lines: DataFrame) -> DataFrame:
    """Replace each line's name with the normalized product name."""
    return lines.withColumn("name", product_name(col("name")))


def drop_zero_units(lines: DataFrame) -> DataFrame:
    """Keep lines with non-zero units, including returns (negative units)."""
    return lines.filter(col("units") != 0)


def with_unit_price(lines: DataFrame) -> DataFrame:
    """Add ``unit_price``, unrounded."""
    return lines.withColumn("unit_price", money.unit_price(col("amount"), col("units")))


def build_purchase_lines(tickets: DataFrame) -> DataFrame:
    """Build the purchase lines used by all statistics, with normalized product names.

    Anonymous tickets and incomplete, placeholder or zero-unit items are excluded. Lines are not
    deduplicated.
    """
    name, units, amount = map(col, ITEM_FIELDS)
    return (
        flatten_items(cleaning.drop_anonymous_tickets(tickets))
        .filter(
            cleaning.is_complete(name, units, amount) & ~cleaning.is_placeholder(name)
        )
        .transform(drop_zero_units)
        .transform(normalize_item_name)
    )


def with_ticket_products(tickets: DataFrame) -> DataFrame:
    """Add ``products``, the distinct names on each ticket's purchase lines, keeping all tickets."""
    nonzero_items = F.filter(
        "items", lambda item: col("client").isNotNull() & (item["units"] != 0)
    )
    products = array_distinct(transform(nonzero_items["name"], product_name))
    pruned_tickets = cleaning.with_narrow_items(tickets)
    return cleaning.drop_placeholder_items(pruned_tickets).withColumn(
        "products", products
    )


def build_cleaning_audit(tickets: DataFrame, window: DayWindow) -> DataFrame:
    """Summarize item counts, ticket counts and amounts per mall and cleaning outcome.

    Each item is attributed to the first rule that rejects it, or to ``kept``, so item counts and
    amounts reconcile with the input.
    """
    name, units, amount = map(col, ITEM_FIELDS)
    purchase_date = col("purchase_date")
    outcome = (
        when(col("client").isNull(), "anonymous")
        .when(purchase_date.isNull(), "bad_date")
        .when(~window.contains(purchase_date), "outside_window")
        .when(~cleaning.is_complete(name, units, amount), "incomplete")
        .when(cleaning.is_placeholder(name), "placeholder")
        .when(units == 0, "zero_units")
        .otherwise("kept")
    )
    return (
        flatten_items(cleaning.add_purchase_date(tickets))
        .groupBy("mall", outcome.alias("outcome"))
        .agg(
            count("*").alias("item_count"),
            count_distinct("ticket_id").alias("ticket_count"),
            money.coalesce_to_zero(F.sum(amount)).alias("amount"),
        )
    )
