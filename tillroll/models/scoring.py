"""Exact scores and top-k lists from a factor model, computed tile by tile."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    first,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from tillroll.functions.vectors import dot_product
from tillroll.models import kernels
from tillroll.models.factors import FactorModel
from tillroll.operators.catalog import add_product_names
from tillroll.operators.joins import null_safe_join
from tillroll.operators.ranking import DEFAULT_TOP_K, validate_top_k, get_top_k_rows
from tillroll.operators.tiling import Grid, TileSize
from tillroll.session import run_concurrently
from tillroll.workspace import checkpoint, stage

# When every score becomes a row, the tile's output is what must fit in memory.
_FULL_OUTPUT_TILE_SIZE = TileSize(rows=1 << 12, cells=1 << 19)

# The shortlist starts at a tile's row limit divided by this factor and grows by it each round.
_SHORTLIST_GROWTH_FACTOR = 8

# Relative tolerance on a score's upper bound, well above any floating-point error.
_ROUNDING_TOLERANCE = 1e-9


def score_products(
    model: FactorModel, size: TileSize = _FULL_OUTPUT_TILE_SIZE
) -> DataFrame:
    """Return ``client``, ``item_id`` and ``score`` for every client-product pair in the model.

    Filter the model with :meth:`FactorModel.for_clients` first. If only the top products are
    needed, :func:`top_products_per_client` is much cheaper.
    """
    clients = _select_vectors(model.clients, "client")
    products = _select_vectors(model.products, "item_id")
    grid = Grid.covering(clients, products, size)
    return grid.apply(
        grid.spread_left(clients, "id"),
        grid.spread_right(products, "id"),
        kernels.all_scores,
        "client bigint, item_id bigint, score double",
    )


def top_products_per_client(
    model: FactorModel,
    k: int = DEFAULT_TOP_K,
    bought: DataFrame | None = None,
    size: TileSize = TileSize(),
) -> DataFrame:
    """Return each client's top ``k`` products by score, excluding the pairs in ``bought``.

    Columns: ``client``, ``rank``, ``item_id`` and ``score``. Ties go to the lower id.
    """
    return _find_top_k_matches(
        model.clients, "client", model.products, "item_id", k, bought, size
    )


def top_clients_per_product(
    model: FactorModel,
    k: int,
    bought: DataFrame | None = None,
    size: TileSize = TileSize(),
) -> DataFrame:
    """Return each product's top ``k`` clients by score, excluding the pairs in ``bought``."""
    return _find_top_k_matches(
        model.products, "item_id", model.clients, "client", k, bought, size
    )


def recommend(
    model: FactorModel, catalog: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each client's top ``k`` products in ``catalog`` with names, even if already bought."""
    return add_product_names(
        top_products_per_client(model.for_products(catalog), k), catalog
    )


def explain_recommendations(
    model: FactorModel, counts: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each client's top ``k`` products, each with the other purchase that supports it most.

    Support is the purchase count times the dot product of the two products' vectors.
    """
    key_cols = ["client", "item_id"]
    recommendations = checkpoint(
        top_products_per_client(model, k).join(model.products, "item_id")
    )
    purchases = counts.join(model.products, "item_id").withColumnsRenamed(
        {"item_id": "because_item_id", "features": "theirs"}
    )
    support = col("purchases") * dot_product(
        "features", "theirs", model.settings.factors
    )
    support_scores = (
        null_safe_join(recommendations, purchases, "client")
        .filter("because_item_id != item_id")
        .select(*key_cols, "because_item_id", support.alias("support"))
    )
    top_support = get_top_k_rows(
        support_scores, key_cols, [desc("support"), "because_item_id"], k=1
    )
    return recommendations.join(top_support.drop("rank"), key_cols, "left").select(
        "client", "rank", "item_id", "because_item_id", "support"
    )


def compute_percentile_ranks(
    model: FactorModel, counts: DataFrame, size: TileSize = TileSize()
) -> DataFrame:
    """Compute the mean percentile rank of each client's purchases, weighted by purchase count.

    A product's percentile is the fraction of all products that score strictly higher: 0 is best,
    and a random ranking gives about 0.5.
    """
    products = _select_vectors(model.products, "item_id")
    num_products = products.count()
    # Hash each client's purchases into buckets no larger than a tile's row limit.
    bucket = pmod(xxhash64("item_id"), num_products // size.rows + 1).alias("part")
    score = dot_product("features", "theirs", model.settings.factors).alias("score")
    purchases = counts.join(products.toDF("item_id", "theirs"), "item_id")
    histories = checkpoint(
        null_safe_join(purchases, model.clients, "client")
        .groupBy("client", bucket)
        .agg(
            first("features").alias("features"),
            collect_list(struct(score, "purchases")).alias("bought"),
            F.sum("purchases").alias("purchases"),
        )
    )
    grid = Grid.covering(histories, products, size)
    higher_counts = grid.apply(
        grid.spread_left(histories, "client", "part"),
        grid.spread_right(products, "id"),
        kernels.higher_scores,
        "client bigint, higher double",
    )
    history_sizes = histories.select(
        "client", "purchases", F.size("bought").alias("products")
    )
    denominator = F.sum("purchases").cast("double") * num_products
    return (
        history_sizes.unionByName(higher_counts, allowMissingColumns=True)
        .groupBy("client")
        .agg(
            F.sum("products").alias("product_count"),
            F.sum("purchases").alias("purchases"),
            try_divide(F.sum("higher"), denominator).alias("mean_percentile"),
        )
    )


def _select_vectors(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(col(id_col).cast("bigint"), "features").toDF("id", "features")


def _find_top_k_matches(
    queries: DataFrame,
    query_key: str,
    candidates: DataFrame,
    candidate_key: str,
    k: int,
    exclusions: DataFrame | None,
    size: TileSize,
) -> DataFrame:
    """Find the exact top ``k`` candidates for each query, pruning by vector norm.

    Shortlists of the highest-norm candidates are scored first. No score exceeds the product of the
    two vectors' norms (Cauchy-Schwarz), so a query is resolved once its ``k``-th shortlist score
    beats that bound for all remaining candidates. Only unresolved queries need a full scan. Rarely
    bought products have small norms, so most of a large catalog is never scored.
    """
    validate_top_k(k)
    spark = queries.sparkSession
    queries = _select_vectors(queries, query_key)
    candidates = _select_vectors(candidates, candidate_key)
    if exclusions is not None:
        exclusions = exclusions.selectExpr(
            f"bigint({query_key}) AS id", f"bigint({candidate_key}) AS skip"
        )
    num_pending, num_candidates = run_concurrently(
        spark, queries.count, candidates.count
    )

    results = []
    full_scan_threshold = shortlist_size = max(k, size.rows // _SHORTLIST_GROWTH_FACTOR)
    while (
        num_pending > full_scan_threshold
        and 2 * num_candidates > shortlist_size * _SHORTLIST_GROWTH_FACTOR
    ):
        norms = candidates.select(_l2_norm().alias("length"))
        [norm_cutoff] = (
            norms.orderBy(desc("length"))
            .limit(shortlist_size + 1)
            .agg(F.min("length"))
            .first()
        )
        shortlist = stage(candidates.filter(_l2_norm() > norm_cutoff), "shortlist")
        grid = Grid.for_session(spark, num_pending, shortlist_size, size)
        top_k = _tiled_top_k(
            queries,
            shortlist,
            k,
            _filter_exclusions(exclusions, "skip", shortlist),
            grid,
        )
        top_k = stage(top_k, "best")
        kth_scores = top_k.filter(col("rank") == k).select("id", "score")
        is_resolved = (
            col("score") > _l2_norm() * norm_cutoff * (1 + _ROUNDING_TOLERANCE)
        ).eqNullSafe(True)
        queries = (
            queries.join(kth_scores, "id", "left").filter(~is_resolved).drop("score")
        )
        queries = stage(queries, "unsettled")
        results.append(null_safe_join(top_k, queries, "id", "left_anti"))
        exclusions = _filter_exclusions(exclusions, "id", queries)
        num_pending = queries.count()
        shortlist_size = shortlist_size * _SHORTLIST_GROWTH_FACTOR

    if num_pending or not results:
        grid = Grid.for_session(spark, num_pending, num_candidates, size)
        results.append(_tiled_top_k(queries, candidates, k, exclusions, grid))
    return reduce(DataFrame.unionByName, results).toDF(
        query_key, "rank", candidate_key, "score"
    )


def _l2_norm() -> Column:
    return expr(
        "sqrt(aggregate(features, 0D, (total, x) -> total + double(x) * double(x)))"
    )


def _filter_exclusions(
    exclusions: DataFrame | None, join_key: str, vectors: DataFrame
) -> DataFrame | None:
    if exclusions is None:
        return None
    return null_safe_join(
        exclusions, vectors.select(col("id").alias(join_key)), join_key, "left_semi"
    )


def _tiled_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclusions: DataFrame | None,
    grid: Grid,
) -> DataFrame:
    """Compute the top ``k`` per tile, then merge the results if queries span several tiles."""
    left = grid.spread_left(queries, "id").withColumn("skip", lit(None).cast("bigint"))
    if exclusions is not None:
        # Use empty vectors, because Spark is very slow to convert consecutive null ones to Arrow.
        left = left.unionByName(
            grid.place(exclusions, "id", "skip").withColumn("features", array())
        )
    top_k = grid.apply(
        left,
        grid.spread_right(candidates, "id"),
        partial(kernels.best_scores, k=k),
        "id bigint, rank bigint, other bigint, score double",
    )
    if grid.right_blocks > 1:
        top_k = get_top_k_rows(top_k, ["id"], [desc("score"), "other"], k)
    return top_k
