"""Ticket-level cleaning rules. Inputs and outputs have one row per ticket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, coalesce, col, transform

from tillroll.functions.dates import DayWindow, written_day
from tillroll.operators.ordering import forward_fill
from tillroll.schemas import ITEM_FIELDS

# Unused export fields, and the sentinel string that marks a placeholder item.
AUXILIARY_FIELDS = ("a_data", "n_a_data", "DtoMV")
PLACEHOLDER = "None"


def is_complete(name: Column, units: Column, amount: Column) -> Column:
    """Return whether an item's name, units and amount are all non-null."""
    return name.isNotNull() & units.isNotNull() & amount.isNotNull()


def is_placeholder(marker: Column) -> Column:
    """Return whether a field contains the placeholder string (case-sensitive)."""
    return marker.isNotNull() & marker.contains(PLACEHOLDER)


def drop_anonymous_tickets(tickets: DataFrame) -> DataFrame:
    """Drop tickets with a null client."""
    return tickets.filter(col("client").isNotNull())


def drop_placeholder_items(tickets: DataFrame, marker_field: str = "name") -> DataFrame:
    """Remove incomplete and placeholder items. Tickets with no valid items get an empty array."""

    def is_valid_item(item: Column) -> Column:
        complete = is_complete(item["name"], item["units"], item["amount"])
        return complete & ~is_placeholder(item[marker_field])

    return tickets.withColumn(
        "items", coalesce(F.filter("items", is_valid_item), array())
    )


def select_item_fields(fields: Sequence[str]) -> Column:
    """Project ``items`` to the given fields. A null item becomes a struct of nulls.

    Zipping the fields, unlike rebuilding each struct, allows nested column pruning in Parquet.
    """
    return arrays_zip(*(f"items.`{field}`" for field in fields))


def with_narrow_items(tickets: DataFrame) -> DataFrame:
    """Prune ``items`` so that only the fields needed for purchase lines are read."""
    return tickets.withColumn("items", select_item_fields(ITEM_FIELDS))


def drop_auxiliary_fields(
    tickets: DataFrame, fields: Sequence[str] = AUXILIARY_FIELDS
) -> DataFrame:
    """Drop the given fields (case-insensitive) from tickets and items. Null items stay null."""
    excluded = {field.lower() for field in fields}
    item_fields = tickets.schema["items"].dataType.elementType.fieldNames()
    if fields_to_drop := [
        f"`{field}`" for field in item_fields if field.lower() in excluded
    ]:
        items = transform("items", lambda item: item.dropFields(*fields_to_drop))
        tickets = tickets.withColumn("items", items)
    return tickets.drop(
        *(column for column in tickets.columns if column.lower() in excluded)
    )


def add_purchase_date(tickets: DataFrame) -> DataFrame:
    """Add ``purchase_date``, the date as written in ``date_raw``, or null if it is invalid."""
    return tickets.withColumn("purchase_date", written_day(col("date_raw")))


def filter_valid_dates(tickets: DataFrame) -> DataFrame:
    """Add ``purchase_date`` and keep only tickets with a valid date."""
    return add_purchase_date(tickets).filter(col("purchase_date").isNotNull())


def undated_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets with a missing or invalid date."""
    return tickets.filter(written_day(col("date_raw")).isNull())


def trailing_window(tickets: DataFrame, window: DayWindow) -> DataFrame:
    """Keep tickets dated within ``window`` and add ``purchase_date``."""
    # ISO dates sort lexicographically, and a range filter on the raw string can be pushed down to
    # skip Parquet row groups. The upper bound need not be a valid date.
    exclusive_end = f"{window.end.isoformat()[:8]}{window.end.day + 1:02d}"
    date_raw = col("date_raw")
    return filter_valid_dates(
        tickets.filter(
            (date_raw >= window.start.isoformat()) & (date_raw < exclusive_end)
        )
    )


def clean_tickets(tickets: DataFrame, window: DayWindow) -> DataFrame:
    """Keep non-anonymous tickets in ``window`` and drop placeholder items and auxiliary fields."""
    return (
        tickets.transform(drop_anonymous_tickets)
        .transform(trailing_window, window)
        .transform(with_narrow_items)
        .transform(drop_auxiliary_fields)
        .transform(drop_placeholder_items)
    )


def fill_missing_clients(
    tickets: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Forward-fill null clients and flag the affected tickets as ``filled``.

    ``order`` lists the columns that define file order; rows that tie on them must be duplicates.
    Only the distinct positions and their clients are sorted, not the full ticket rows.
    """
    positions = forward_fill(
        tickets.select(*order, "client").distinct(), order, "client", "known"
    )
    imputed = positions.filter(col("client").isNull() & col("known").isNotNull()).drop(
        "client"
    )
    return (
        tickets.join(imputed, list(order), "left")
        .withColumn("client", coalesce("client", "known"))
        .withColumn("filled", col("known").isNotNull())
        .drop("known")
    )
