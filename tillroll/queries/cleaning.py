"""Queries that apply the cleaning rules individually and in combination."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, lines
from tillroll.queries.inputs import REPORT_WINDOW, Inputs
from tillroll.schemas import ITEM_FIELDS, LINE_COLUMNS, NARROW_LINE_COLUMNS


def drop_anonymous_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Drop tickets that have no client."""
    tickets = cleaning.drop_anonymous_tickets(Inputs(spark, folder).tickets())
    return tickets.select("seq", "ticket_id", "mall", "date_raw", "client")


def drop_placeholder_items(spark: SparkSession, folder: str) -> DataFrame:
    """Drop incomplete and placeholder items from each ticket."""
    tickets = cleaning.drop_placeholder_items(Inputs(spark, folder).tickets())
    return tickets.select("seq", "ticket_id", "items")


def drop_auxiliary_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Drop unused fields from each ticket's items."""
    tickets = cleaning.drop_auxiliary_fields(Inputs(spark, folder).tickets())
    return tickets.select("seq", "ticket_id", "items")


def truncate_date(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each ticket's date as recorded, ignoring the time and UTC offset."""
    tickets = cleaning.add_purchase_date(Inputs(spark, folder).tickets())
    return tickets.select("seq", "ticket_id", "date_raw", "purchase_date")


def trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    """Filter tickets to the reporting window."""
    tickets = cleaning.trailing_window(Inputs(spark, folder).tickets(), REPORT_WINDOW)
    return tickets.select("seq", "ticket_id", "client", "purchase_date")


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-anonymous tickets in the window, without placeholder items or auxiliary fields."""
    tickets = cleaning.clean_tickets(Inputs(spark, folder).tickets(), REPORT_WINDOW)
    return tickets.select(
        "seq", "ticket_id", "mall", "purchase_date", "client", "items"
    )


def fill_missing_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill missing clients across tickets in export order."""
    tickets = Inputs(spark, folder).tickets().select("seq", "ticket_id", "client")
    return cleaning.fill_missing_clients(tickets)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize, per mall, the items and amounts each cleaning rule removes and those retained."""
    return lines.build_cleaning_audit(Inputs(spark, folder).tickets(), REPORT_WINDOW)


def flatten_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode raw tickets into one row per item, with the ticket's client, id, date and mall."""
    tickets = cleaning.add_purchase_date(Inputs(spark, folder).tickets())
    return lines.flatten_items(tickets).select("seq", "item_no", *LINE_COLUMNS)


def normalize_item_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized product name of each item."""
    items = lines.flatten_items(Inputs(spark, folder).tickets())
    return lines.normalize_item_name(items).select("seq", "item_no", "name")


def drop_zero_units(spark: SparkSession, folder: str) -> DataFrame:
    """Keep items with nonzero units, including returns."""
    items = lines.flatten_items(Inputs(spark, folder).tickets())
    return lines.drop_zero_units(items).select("seq", "item_no", *ITEM_FIELDS)


def unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Add the unrounded unit price to each line in the purchase history."""
    return lines.with_unit_price(
        Inputs(spark, folder).history().select(*NARROW_LINE_COLUMNS)
    )


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build the purchase lines used by all statistics, with product names and unit prices."""
    tickets = cleaning.add_purchase_date(Inputs(spark, folder).tickets())
    return lines.with_unit_price(lines.build_purchase_lines(tickets)).select(
        "seq", "item_no", *NARROW_LINE_COLUMNS, "unit_price", "purchase_date", "mall"
    )
