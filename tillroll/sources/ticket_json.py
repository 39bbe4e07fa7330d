"""Read tickets from JSON array files, and read and write cleaned tickets as JSON Lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    flatten,
    forall,
    map_keys,
    posexplode_outer,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from tillroll.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONF,
    parse_json_strict,
    parse_json_integer,
)
from tillroll.functions.money import AMOUNT
from tillroll.session import default_settings, get_listing_defaults
from tillroll.sources.dump import ItemFields
from tillroll.sources.fields import require_fields_by_position
from tillroll.workspace import stage

# Variants accept any value, so one malformed field does not invalidate the whole file.
_FILE_SCHEMA = """array<struct<
    _id: string, mall: string, date: string, client: variant, items: variant>>"""

_CLEAN_TICKET_SCHEMA = """
    _id string, mall string, date date, client bigint,
    items array<struct<name: string, units: bigint, amount: decimal(18,2)>>
"""
_JSON_KEYS = {"ticket_id": "_id", "purchase_date": "date"}


@dataclass(frozen=True)
class JsonTickets:
    """The result of parsing a folder of JSON arrays. Tickets have the same columns as a dump's."""

    tickets: DataFrame
    invalid_files: DataFrame
    item_fields: ItemFields


def read_ticket_json(
    spark: SparkSession, folder: str, item_fields: ItemFields | None = None
) -> JsonTickets:
    """Read files that each contain one JSON array of tickets.

    Any other file, such as a truncated one, yields no tickets and is listed as invalid. Validation
    needs the whole file, so files are not split across tasks; use the splittable dump format for
    very large exports.

    ``item_fields`` are the keys of an item's name, units and amount. If omitted, they are inferred
    as the first, second-to-last and last of all item keys in sorted order. For duplicate keys, the
    last value is used.
    """
    with default_settings(spark, get_listing_defaults(spark)):
        raw_files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    parsed_files = raw_files.select(
        col("_metadata.file_path").alias("file"),
        parse_json_strict(col("value"), _FILE_SCHEMA).alias("content"),
    )
    is_valid = forall("content", lambda ticket: ticket.isNotNull()).eqNullSafe(True)
    elements = posexplode_outer(when(col("valid"), col("content")))
    df = parsed_files.withColumn("valid", is_valid)
    df = df.select("file", "valid", elements.alias("position", "ticket"))
    item_maps = try_variant_get("ticket.items", "$", "array<map<string, variant>>")
    df = df.withColumn("ticket", col("ticket").withField("items", item_maps))
    with default_settings(spark, ALLOW_DUPLICATE_KEYS_CONF):
        df = stage(df, "json")

    tickets = df.filter(col("position").isNotNull()).withColumn(
        "items", col("ticket.items")
    )
    name_key, units_key, amount_key = item_fields = (
        item_fields or _discover_item_fields(tickets)
    )

    def parse_item(item: Column) -> Column:
        return struct(
            item[name_key].try_cast("string").alias("name"),
            parse_json_integer(to_json(item[units_key])).alias("units"),
            to_json(item[amount_key]).try_cast(AMOUNT).alias("amount"),
        )

    typed_tickets = tickets.select(
        "file",
        (col("position") + 1).cast("bigint").alias("doc_no"),
        col("ticket._id").alias("ticket_id"),
        col("ticket.mall").alias("mall"),
        col("ticket.date").alias("date_raw"),
        parse_json_integer(to_json("ticket.client")).alias("client"),
        transform("items", parse_item).alias("items"),
    )
    return JsonTickets(
        typed_tickets, df.filter(~col("valid")).select("file"), item_fields
    )


def _discover_item_fields(tickets: DataFrame) -> ItemFields:
    keys = flatten(transform(array_compact("items"), map_keys))
    keys = stage(
        tickets.select(explode(array_distinct(keys)).alias("key")).distinct(), "keys"
    )
    return require_fields_by_position(keys)


def write_clean_json(tickets: DataFrame, folder: str) -> None:
    """Write cleaned tickets as splittable JSON Lines, overwriting any existing output."""
    documents = tickets.select("ticket_id", "mall", "purchase_date", "client", "items")
    documents.withColumnsRenamed(_JSON_KEYS).write.json(
        folder, mode="overwrite", ignoreNullFields=False
    )


def read_clean_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_clean_json`. Fails on records that violate the schema."""
    documents = spark.read.json(folder, schema=_CLEAN_TICKET_SCHEMA, mode="FAILFAST")
    return documents.withColumnsRenamed(
        {key: column for column, key in _JSON_KEYS.items()}
    )
