"""Market basket analysis. A basket is the set of products with positive units on one ticket."""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    size,
    try_divide,
)

from tillroll.operators import cooccurrence, graph
from tillroll.operators.cooccurrence import SEGMENT_SIZE, pack_groups
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import add_row_numbers
from tillroll.session import run_concurrently
from tillroll.workspace import stage

_TICKET_KEY = ("client", "ticket_id")


@dataclass(frozen=True)
class Baskets:
    """Baskets materialised as arrays of product indices.

    ``products`` maps each ``item`` index to its ``name``. Indices are assigned in name order.
    """

    products: DataFrame
    segments: DataFrame

    @classmethod
    def from_lines(
        cls, lines: DataFrame, min_lines: int, segment_size: int
    ) -> "Baskets":
        """Build one basket per ticket, pruning products on fewer than ``min_lines`` lines.

        Such products cannot be in enough baskets to be frequent. ``lines`` is scanned once.
        """
        sales = stage(lines.filter("units > 0").select(*_TICKET_KEY, "name"), "sales")
        indexed = add_row_numbers(
            sales.groupBy("name").count(), ["name"], "item", start=0
        )
        products = stage(
            indexed.selectExpr("int(item) AS item", "name", "count"), "products"
        )
        frequent = products.filter(col("count") >= min_lines)
        segments = pack_groups(
            sales.join(frequent, "name", "left"), _TICKET_KEY, segment_size
        )
        return cls(products.drop("count"), segments)

    def count(self) -> int:
        """Return the number of baskets, including those whose products were all pruned."""
        large_id = col("large")
        return self.segments.agg(
            count_if(large_id.isNull()) + count_distinct(large_id)
        ).first()[0]

    def with_name(self, df: DataFrame, item_col: str, name_col: str) -> DataFrame:
        """Look up the product name for each index in ``item_col`` and add it as ``name_col``."""
        return df.join(self.products.toDF(item_col, name_col), item_col)


def bought_together(
    lines: DataFrame, min_cooccurrences: int = 5, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Find product pairs in at least ``min_cooccurrences`` baskets, with confidences and lift."""
    baskets = Baskets.from_lines(lines, min_cooccurrences, segment_size)
    pairs, num_baskets = run_concurrently(
        lines.sparkSession,
        lambda: cooccurrence.find_frequent_pairs(baskets.segments, min_cooccurrences),
        baskets.count,
    )
    named_pairs = baskets.with_name(
        baskets.with_name(pairs, "item", "name_a"), "other", "name_b"
    )
    confidence = col("together") / col("groups")
    return named_pairs.select(
        "name_a",
        "name_b",
        "together",
        confidence.alias("confidence_ab"),
        (col("together") / col("other_groups")).alias("confidence_ba"),
        (confidence * num_baskets / col("other_groups")).alias("lift"),
    )


def product_families(
    lines: DataFrame,
    min_cooccurrences: int = 3,
    confidence_denominator: int = 10,
    segment_size: int = SEGMENT_SIZE,
) -> DataFrame:
    """Group products into families, the connected components of the co-occurrence graph.

    An edge requires at least ``min_cooccurrences`` shared baskets and a confidence of at least
    ``1 / confidence_denominator`` in both directions. Each family is named after its first product.
    A product without edges forms its own family.
    """
    baskets = Baskets.from_lines(lines, min_cooccurrences, segment_size)
    edges = cooccurrence.find_frequent_pairs(
        baskets.segments, min_cooccurrences
    ).filter(
        col("together") * confidence_denominator >= greatest("groups", "other_groups")
    )
    components = baskets.with_name(
        graph.find_connected_components(edges), "root", "family"
    )
    family_sizes = components.groupBy("family").agg(
        (F.count("*") + 1).alias("family_size")
    )
    members = baskets.products.join(components, "item", "left")
    members = members.select("name", coalesce("family", "name").alias("family"))
    with_sizes = join_lookup(members, family_sizes, "family", "left").fillna(
        {"family_size": 1}
    )
    return with_sizes.select("name", "family", "family_size")


def product_centrality(
    lines: DataFrame,
    min_cooccurrences: int = 3,
    iterations: int = 20,
    damping: float = 0.85,
    segment_size: int = SEGMENT_SIZE,
) -> DataFrame:
    """Compute product PageRank, weighting edges by shared baskets. High scores indicate hubs."""
    baskets = Baskets.from_lines(lines, min_cooccurrences, segment_size)
    edges = cooccurrence.find_frequent_pairs(baskets.segments, min_cooccurrences)
    ranks = graph.pagerank(edges, "together", iterations, damping)
    return baskets.with_name(ranks, "item", "name").select(
        "name", "links", "centrality"
    )


def frequent_product_sets(
    lines: DataFrame,
    min_support: float = 0.002,
    min_baskets: int = 5,
    segment_size: int = SEGMENT_SIZE,
) -> DataFrame:
    """Mine frequent itemsets of any size that meet both ``min_baskets`` and ``min_support``.

    Columns: ``names`` (sorted), ``set_size``, ``baskets`` (count) and ``support`` (fraction).
    """
    baskets = Baskets.from_lines(lines, min_baskets, segment_size)
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets))
    singletons = cooccurrence.count_item_groups(baskets.segments).filter(
        col("groups") >= min_count
    )
    pairs = stage(
        cooccurrence.find_frequent_pairs(baskets.segments, min_count), "pairs"
    )
    itemsets_by_size = [
        singletons.select(
            array("item").alias("members"), col("groups").alias("baskets")
        ),
        pairs.select(
            array("item", "other").alias("members"), col("together").alias("baskets")
        ),
        *_mine_larger_itemsets(baskets.segments, pairs, min_count),
    ]
    members = functools.reduce(DataFrame.union, itemsets_by_size).withColumn(
        "item", explode("members")
    )
    return (
        baskets.with_name(members, "item", "name")
        .groupBy("members", "baskets")
        .agg(array_sort(collect_list("name")).alias("names"))
        .select(
            "names",
            size("names").alias("set_size"),
            "baskets",
            try_divide("baskets", lit(num_baskets)).alias("support"),
        )
    )


def _mine_larger_itemsets(
    segments: DataFrame, pairs: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size three, then four, and so on until none remain.

    For each frequent itemset, a basket is projected onto the items that could still extend it
    (``rest``), and identical projections are merged. This uses only joins and aggregations, which
    can spill to disk; an FP-tree would have to hold a popular product's baskets in one task.
    """
    adjacency = stage(
        pairs.groupBy("item").agg(collect_list("other").alias("partners")), "later"
    )
    singletons = _explode_extensions(_build_initial_projections(segments, pairs))
    frequent = _explode_extensions(_prune_extensions(singletons, adjacency))
    while not (
        projections := _merge_duplicate_baskets(_prune_extensions(frequent, adjacency))
    ).isEmpty():
        extensions = _explode_extensions(projections)
        support_counts = extensions.groupBy("members").agg(
            F.sum("baskets").alias("baskets")
        )
        itemsets = stage(support_counts.filter(col("baskets") >= min_count), "sets")
        yield itemsets
        frequent = extensions.join(itemsets, "members", "left_semi")


def _build_initial_projections(segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the projected baskets for the empty itemset.

    Large baskets are reassembled from their segments, keeping only products in a frequent pair.
    There are at most (mean basket size / minimum support) such products.
    """
    paired_items = pairs.select(explode(array("item", "other")).alias("item"))
    large_baskets = (
        segments.filter("large IS NOT NULL")
        .select("large", explode("items").alias("item"))
        .join(paired_items, "item", "left_semi")
        .groupBy("large")
        .agg(collect_list("item").alias("items"))
    )
    return (
        segments.filter("large IS NULL")
        .unionByName(large_baskets)
        .filter(size("items") > 2)
        .select(
            array().cast("array<int>").alias("members"),
            col("items").alias("rest"),
            lit(1).cast("bigint").alias("baskets"),
        )
    )


def _explode_extensions(projections: DataFrame) -> DataFrame:
    """Explode each projected basket into one row per item that can extend its itemset."""
    exploded = projections.withColumn("item", explode("rest"))
    return exploded.withColumn("members", concat("members", array("item")))


def _prune_extensions(extensions: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Keep each basket's higher-indexed items that form a frequent pair with the last one added."""
    # array_intersect preserves the first array's order and hashes only the short second one.
    remaining_items = array_intersect("partners", "rest").alias("rest")
    pruned = extensions.join(adjacency, "item").select(
        "members", remaining_items, "baskets"
    )
    return pruned.filter(size("rest") > 0)


def _merge_duplicate_baskets(projections: DataFrame) -> DataFrame:
    grouped = projections.groupBy("members", "rest")
    return stage(grouped.agg(F.sum("baskets").alias("baskets")), "reduced")
