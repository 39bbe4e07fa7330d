"""Product similarity and recommendations from co-purchase counts, without a trained model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, floor, sqrt

from tillroll.operators.cooccurrence import (
    SEGMENT_SIZE,
    pack_groups,
    find_candidate_pairs,
)
from tillroll.operators.ranking import DEFAULT_TOP_K, get_top_k_rows, get_top_k_scores
from tillroll.workspace import stage


def _pack_by_client(counts: DataFrame, segment_size: int) -> DataFrame:
    client_items = counts.select("client", col("item_id").cast("int").alias("item"))
    return pack_groups(client_items, ["client"], segment_size)


def find_similar_products(
    counts: DataFrame, k: int = DEFAULT_TOP_K, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Return each product's top ``k`` neighbours by cosine similarity of their buyer sets.

    Similarities are compared at nine decimals so that floating-point error does not break ties.
    ``counts`` is read several times, so pass a materialized or checkpointed table.
    """
    pairs = find_candidate_pairs(
        _pack_by_client(counts, segment_size), k, ["groups", "item"]
    )
    cosine = col("together") / sqrt(col("groups").cast("double") * col("other_groups"))
    order_by = [floor(col("cosine") * 1e9 + 0.5).desc(), "other"]
    return get_top_k_rows(
        pairs.withColumn("cosine", cosine), ["item"], order_by, k
    ).select(
        col("item").cast("bigint").alias("item_id"),
        "rank",
        col("other").cast("bigint").alias("other_id"),
        col("together").alias("shared"),
        "cosine",
    )


def recommend_by_co_purchase(
    counts: DataFrame,
    k: int = DEFAULT_TOP_K,
    num_neighbours: int = 20,
    segment_size: int = SEGMENT_SIZE,
) -> DataFrame:
    """Recommend each client's top ``k`` unpurchased products by co-purchase score.

    Each purchased product contributes to the ``num_neighbours`` products it shares most buyers
    with, weighted by that overlap times the client's purchase count. ``counts`` is read several
    times.
    """
    pairs = find_candidate_pairs(
        _pack_by_client(counts, segment_size), num_neighbours, ["item"]
    )
    neighbours = get_top_k_rows(
        pairs, ["item"], [desc("together"), "other"], num_neighbours
    ).select(
        col("item").cast("bigint").alias("item_id"),
        col("other").cast("bigint"),
        "together",
    )
    contributions = counts.join(stage(neighbours, "neighbours"), "item_id").select(
        "client",
        col("other").alias("item_id"),
        (col("purchases") * col("together")).alias("score"),
    )
    # Union in purchased products with a null score to exclude them without a second shuffle.
    scores = (
        contributions.unionByName(
            counts.select("client", "item_id"), allowMissingColumns=True
        )
        .groupBy("client", "item_id")
        .agg(
            F.sum("score").alias("score"),
            bool_or(col("score").isNull()).alias("bought"),
        )
        .filter(~col("bought"))
    )
    return get_top_k_scores(scores, k).select("client", "rank", "item_id", "score")
