"""The product catalog: ids, names and average prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tillroll.functions.money import rounded_price, rounded_ratio
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import add_row_numbers

FIRST_ITEM_ID = 100000
PREVIEW_ROWS = 20


def price_partial_aggs() -> list[Column]:
    """Return the additive partial aggregates ``price_sum`` and ``line_count`` over lines."""
    unit_price = rounded_price(col("amount"), col("units"), places=6)
    return [F.sum(unit_price).alias("price_sum"), count("*").alias("line_count")]


def avg_price_from_partials() -> Column:
    """Compute ``avg_price`` from the columns produced by :func:`price_partial_aggs`."""
    return rounded_ratio(col("price_sum"), col("line_count")).alias("avg_price")


def compute_average_price(lines: DataFrame) -> DataFrame:
    """Compute the mean unit price per product, weighting lines equally (not revenue / units)."""
    return (
        lines.groupBy("name")
        .agg(*price_partial_aggs())
        .select("name", avg_price_from_partials())
    )


def assign_item_ids(products: DataFrame, start: int = FIRST_ITEM_ID) -> DataFrame:
    """Assign consecutive ids to distinct products in name order, so reruns are deterministic."""
    return add_row_numbers(products, ["name"], "item_id", start).select(
        "item_id", *products.columns
    )


def build_product_catalog(lines: DataFrame) -> DataFrame:
    """Return ``item_id``, ``name`` and ``avg_price`` for every product in ``lines``."""
    return assign_item_ids(compute_average_price(lines))


def deduplicate_catalog_entries(
    entries: DataFrame, order: str = "position"
) -> DataFrame:
    """Deduplicate well-formed catalog entries by ``item_id``, keeping the first ``name``."""
    first_name = min_by("name", order).alias("name")
    return entries.filter("well_formed").groupBy("item_id").agg(first_name)


def get_item_ids_by_name(catalog: DataFrame) -> DataFrame:
    """Return one ``item_id`` per name, taking the lowest if a name has several."""
    return catalog.groupBy("name").agg(F.min("item_id").alias("item_id"))


def build_new_catalog_entries(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign ids to distinct products missing from ``catalog``, starting after its highest id."""
    max_item_id = catalog.agg(F.max("item_id")).first()[0]
    new_products = products.join(catalog, "name", "left_anti")
    return assign_item_ids(
        new_products, FIRST_ITEM_ID if max_item_id is None else max_item_id + 1
    )


def catalog_preview(catalog: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the entries with the lowest ids, for inspecting the catalog before training."""
    return catalog.select("item_id", "name").orderBy("item_id", "name").limit(num_rows)


def add_product_names(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join product names onto recommendations, dropping unmatched rows without re-ranking."""
    with_names = join_lookup(
        recommendations, catalog.select("item_id", "name"), "item_id"
    )
    return with_names.select("client", "rank", "item_id", "name", "score")
