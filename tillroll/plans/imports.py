"""Load dump, JSON, count and catalog files, and quarantine malformed input."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.catalog import deduplicate_catalog_entries
from tillroll.operators.interactions import aggregate_parsed_counts
from tillroll.session import run_concurrently
from tillroll.sources import flat_text
from tillroll.sources.dump import (
    ItemFields,
    get_corrupt_parts,
    read_dump_parts,
    merge_document_parts,
)
from tillroll.sources.fields import discover_item_fields
from tillroll.sources.ticket_json import read_ticket_json
from tillroll.workspace import save, stage


def load_documents(
    spark: SparkSession,
    folder: str,
    output: str,
    item_fields: ItemFields | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Load all dump documents. Corrupt ones are also quarantined with file, position and part.

    If ``item_fields`` is omitted, the fields are inferred in an extra pass over the dump.
    """
    item_fields = item_fields or discover_item_fields(spark, folder, in_parts)
    parts = read_dump_parts(spark, folder, item_fields, in_parts)
    save(get_corrupt_parts(parts), f"{output}/broken_documents")
    return merge_document_parts(parts)


def load_json_tickets(
    spark: SparkSession, folder: str, output: str, item_fields: ItemFields | None = None
) -> DataFrame:
    """Load tickets from a folder of JSON array files, and record the names of invalid files."""
    result = read_ticket_json(spark, folder, item_fields)
    save(result.invalid_files, f"{output}/invalid_files")
    return result.tickets


def load_counts(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    crlf: bool = True,
) -> DataFrame:
    """Load the interaction matrix from a folder of ``client item_id count`` text files.

    With ``strict``, a malformed line fails the load. If ``crlf`` is false, lines ending in CRLF
    are treated as malformed.
    """
    parsed = flat_text.parse_interactions(
        flat_text.read_lines(spark, folder, crlf), strict
    )
    return _quarantine_malformed(
        aggregate_parsed_counts(parsed), parsed, f"{output}/malformed_counts"
    )


def load_catalog(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> DataFrame:
    """Load ids and names from catalog files. With ``strict``, a malformed line fails the load."""
    parsed = flat_text.parse_item_names(
        flat_text.read_ordered_lines(spark, folder), strict
    )
    return _quarantine_malformed(
        deduplicate_catalog_entries(parsed), parsed, f"{output}/malformed_names"
    )


def _quarantine_malformed(
    valid_rows: DataFrame, parsed: DataFrame, quarantine_path: str
) -> DataFrame:
    staged_rows, _ = run_concurrently(
        valid_rows.sparkSession,
        lambda: stage(valid_rows, "import"),
        lambda: save(flat_text.get_malformed_lines(parsed), quarantine_path),
    )
    return staged_rows
