"""Queries that read and write the supported file formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions import json_text
from tillroll.functions.dates import strict_date
from tillroll.operators.lines import drop_zero_units, flatten_items
from tillroll.operators.sales import item_stats
from tillroll.plans import dump_jobs, exports, imports
from tillroll.queries.inputs import Inputs
from tillroll.schemas import ITEM_FIELDS
from tillroll.sources import flat_text
from tillroll.sources.archive import restore_files, with_file_id
from tillroll.workspace import new_temp_path, save


def read_ticket_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read the items of all dump documents, flagging and quarantining corrupt documents."""
    dump_folder = restore_files(Inputs(spark, folder).table("ticket_dump"))
    documents = imports.load_documents(
        spark, dump_folder, new_temp_path(spark, "dump"), ITEM_FIELDS
    )
    ticket_columns = ["ticket_id", "mall", "date_raw", "client"]
    return flatten_items(with_file_id(documents), keep_empty=True).select(
        "file_id", "doc_no", "item_no", "broken", *ticket_columns, *ITEM_FIELDS
    )


def profile_dump_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the large dump's fields, reporting their observed value types and inferred types."""
    source = Inputs(spark, folder).long_dump()
    return dump_jobs.profile_dump(spark, source, new_temp_path(spark, "profile"))


def unwrap_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the type wrappers in each dump file's text with plain JSON values."""
    body = json_text.unwrap_literals(col("body")).alias("body")
    return Inputs(spark, folder).table("ticket_dump").select("file_id", body)


def read_ticket_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read items from files containing one JSON array each, inferring the item schema."""
    json_folder = restore_files(Inputs(spark, folder).table("ticket_json"))
    tickets = imports.load_json_tickets(
        spark, json_folder, new_temp_path(spark, "json")
    )
    purchase_date = strict_date(col("date_raw")).alias("purchase_date")
    dated_tickets = with_file_id(tickets).select(
        "file_id", "ticket_id", "mall", purchase_date, "client", "items"
    )
    return flatten_items(dated_tickets, keep_empty=True)


def read_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every line of the count file, flagging and quarantining malformed lines."""
    parsed = flat_text.parse_interactions(
        Inputs(spark, folder).table("interaction_text")
    )
    save(
        flat_text.get_malformed_lines(parsed), new_temp_path(spark, "malformed-counts")
    )
    return parsed.select(
        "line_no", "well_formed", "client", "client_hash", "item_id", "purchases"
    )


def read_item_names(spark: SparkSession, folder: str) -> DataFrame:
    """Read the id and trimmed name from each well-formed line of the catalog file."""
    lines = flat_text.read_lines(spark, Inputs(spark, folder).catalog_files())
    return (
        flat_text.parse_item_names(lines)
        .filter("well_formed")
        .select("item_id", "name")
    )


def export_purchase_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export the purchase history as text in two layouts and read it back."""
    lines = Inputs(spark, folder).history()
    return exports.export_purchase_text(lines, new_temp_path(spark, "purchase-text"))


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Export historical product statistics as headerless text and read them back."""
    output = new_temp_path(spark, "text")
    stats = item_stats(drop_zero_units(Inputs(spark, folder).history()))
    exports.export_tables({"item_stats": stats}, output)
    return flat_text.read_lines(spark, f"{output}/item_stats").select("line")
