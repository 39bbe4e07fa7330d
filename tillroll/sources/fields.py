"""Profile a dump with an unknown schema and infer the source keys for its item fields."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    posexplode,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from tillroll.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONF,
    get_json_type,
    parse_json_strict,
)
from tillroll.operators.cleaning import AUXILIARY_FIELDS
from tillroll.schemas import ITEM_FIELDS
from tillroll.session import default_settings, get_small_file_defaults
from tillroll.sources import dump
from tillroll.workspace import stage

_JSON_OBJECT_TYPE = "map<string, variant>"


@dataclass(frozen=True)
class DumpProfile:
    """Field statistics and unparseable documents for a dump.

    ``fields`` counts ``occurrences`` by ``level`` (ticket or item), ``field`` and ``kind`` (JSON
    type). ``unreadable`` lists the ``file`` and ``doc_no`` of documents that are not valid JSON.
    """

    fields: DataFrame
    unreadable: DataFrame

    def item_keys(self) -> DataFrame:
        """Return each distinct item ``key``, excluding auxiliary fields."""
        item_fields = self.fields.filter("level = 'item'").filter(
            ~col("field").isin(*AUXILIARY_FIELDS)
        )
        return item_fields.select(col("field").alias("key")).distinct()

    def with_roles(self) -> DataFrame:
        """Add each field's ``role``: auxiliary, or name, units or amount inferred by position."""
        role = when(col("field").isin(*AUXILIARY_FIELDS), "auxiliary")
        for key, role_name in zip(
            infer_fields_by_position(self.item_keys()) or (), ITEM_FIELDS
        ):
            role = role.when(
                (col("level") == "item") & (col("field") == key), role_name
            )
        return self.fields.withColumn("role", role)


def profile_dump(
    spark: SparkSession, folder: str, multipart: bool = False
) -> DumpProfile:
    """Count field occurrences across a dump's documents, using the last value of duplicate keys."""
    with default_settings(
        spark, ALLOW_DUPLICATE_KEYS_CONF | get_small_file_defaults(spark)
    ):
        fragments = dump.group_lines_into_fragments(
            dump.scan_lines(spark.read, folder, multipart)
        )
        documents = dump.number_and_reassemble(
            stage(_parse_field_types(fragments), "kinds"), _parse_field_types
        )
    objects = documents.select(posexplode("kinds").alias("position", "kinds"))
    level = when(col("position") == 0, "ticket").otherwise("item").alias("level")
    fields = objects.select(level, explode("kinds").alias("field", "kind"))
    field_counts = fields.groupBy("level", "field", "kind").agg(
        count("*").alias("occurrences")
    )
    unreadable = documents.filter("kinds IS NULL AND part = 1").select("file", "doc_no")
    return DumpProfile(stage(field_counts, "fields"), unreadable)


def infer_fields_by_position(keys: DataFrame) -> dump.ItemFields | None:
    """Return the first, second-to-last and last ``key`` by code point; None if fewer than three."""
    last_keys = [row.key for row in keys.orderBy(desc("key")).take(3)]
    return (
        (keys.orderBy("key").first().key, last_keys[1], last_keys[0])
        if len(last_keys) == 3
        else None
    )


def require_fields_by_position(keys: DataFrame) -> dump.ItemFields:
    """Infer fields with :func:`infer_fields_by_position`, using ``ITEM_FIELDS`` if no keys exist.

    Raises ``ValueError`` if there are only one or two keys.
    """
    inferred_fields = infer_fields_by_position(keys)
    if not inferred_fields and (
        found_keys := sorted(row.key for row in keys.collect())
    ):
        raise ValueError(
            f"cannot tell name, units and amount from the item keys {found_keys}"
        )
    return inferred_fields or ITEM_FIELDS


def discover_item_fields(
    spark: SparkSession, folder: str, multipart: bool = False
) -> dump.ItemFields:
    """Return a dump's name, units and amount keys, matched by name or else inferred by position."""
    keys = profile_dump(spark, folder, multipart).item_keys()
    has_standard_keys = keys.filter(col("key").isin(*ITEM_FIELDS)).count() == len(
        ITEM_FIELDS
    )
    return ITEM_FIELDS if has_standard_keys else require_fields_by_position(keys)


def _parse_field_types(fragments: DataFrame) -> DataFrame:
    """Add ``kinds``: a map from field to JSON type for the ticket, followed by one per item."""

    def get_field_types(value: Column) -> Column:
        return transform_values(
            try_variant_get(value, "$", _JSON_OBJECT_TYPE),
            lambda _, v: get_json_type(v),
        )

    document = col("document")
    items = coalesce(try_variant_get(document, "$.items", "array<variant>"), array())
    field_types = transform(concat(array(document), items), get_field_types)
    return (
        fragments.withColumn(
            "document", parse_json_strict(dump.fragment_to_json(), "variant")
        )
        .withColumn("kinds", when(document.isNotNull(), field_types))
        .withColumn("text", when(document.isNull(), col("text")))
        .drop("document")
    )
