"""Client segmentation using k-means on the client factor vectors."""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    map_from_entries,
    map_values,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tillroll.functions.vectors import vector_key
from tillroll.models.factors import FactorModel
from tillroll.operators.ordering import add_row_numbers
from tillroll.session import run_concurrently
from tillroll.workspace import checkpoint

# Initial k-means iteration limit, doubled whenever too few client assignments have converged.
_FIRST_ITERATIONS = 30
MIN_CONVERGED_FRACTION = 0.97

# K-means can reach a local optimum that merges distinct groups, so keep the best of several runs.
_NUM_KMEANS_RUNS = 3


@dataclass(frozen=True)
class Segmentation:
    """Each client's ``segment`` and ``distance``, and each segment's ``mean`` and ``size``."""

    members: DataFrame
    segments: DataFrame


def segment_clients(
    model: FactorModel, num_segments: int = 12, seed: int = 42
) -> Segmentation:
    """Cluster clients into non-empty segments, numbered from 1 in order of their lowest client id.

    Distinct vectors are clustered, weighted by client count, so identical vectors share a segment.
    Fewer segments are returned only if there are too few distinct vectors. At least
    ``MIN_CONVERGED_FRACTION`` of the clients are assigned to their nearest centroid.
    """
    clients = model.clients.withColumn("vector", vector_key(col("features")))
    vectors = checkpoint(
        clients.groupBy("vector", "features").agg(
            F.count("*").alias("clients"), F.min("client").alias("first_client")
        )
    )
    dims = range(model.settings.factors)
    centroid_sql = ", ".join(
        f"sum(double(features[{i}]) * clients) / sum(clients)" for i in dims
    )
    for attempt in count():
        clustered, converged = _run_kmeans(
            vectors, num_segments, seed, _FIRST_ITERATIONS << attempt
        )
        clustered = checkpoint(clustered)
        summary = clustered.groupBy("cluster").agg(
            expr(f"array({centroid_sql})").alias("mean"),
            F.sum("clients").alias("size"),
            F.min("first_client").alias("lowest"),
        )
        if (
            converged
            or _compute_converged_fraction(clustered, summary) >= MIN_CONVERGED_FRACTION
        ):
            break
    summary = add_row_numbers(summary, ["lowest"], "segment")
    summary = summary.withColumn("segment", col("segment").cast("int"))

    # The summary has one row per segment, so it can be broadcast.
    members = (
        clients.join(clustered.select("vector", "cluster"), "vector")
        .join(broadcast(summary), "cluster")
        .select(
            "client", "segment", sqrt(_squared_distance(col("mean"))).alias("distance")
        )
    )
    return Segmentation(members, summary.select("segment", "mean", "size"))


def _compute_converged_fraction(clustered: DataFrame, summary: DataFrame) -> float:
    """Return the fraction of clients assigned to their nearest centroid."""
    centroids = summary.agg(
        map_from_entries(collect_list(struct("cluster", "mean")))
    ).scalar()
    min_squared_distance = array_min(transform(map_values("means"), _squared_distance))
    is_converged = (
        _squared_distance(col("means")[col("cluster")]) <= min_squared_distance
    )
    unconverged_fraction = F.sum(when(~is_converged, col("clients"))) / F.sum("clients")
    return 1 - (
        clustered.withColumn("means", centroids).agg(unconverged_fraction).first()[0]
        or 0
    )


def _squared_distance(mean: Column) -> Column:
    squared_diffs = zip_with("features", mean, lambda x, y: F.pow(x - y, 2))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _run_kmeans(
    vectors: DataFrame, num_clusters: int, seed: int, iterations: int
) -> tuple[DataFrame, bool]:
    """Assign a ``cluster`` to each distinct vector and report whether k-means converged.

    No cluster is left empty if there are enough vectors.
    """
    if vectors.count() <= num_clusters:
        return vectors.withColumn("cluster", col("first_client")), True

    points = vectors.withColumn("point", array_to_vector("features"))
    estimator = KMeans(
        featuresCol="point",
        weightCol="clients",
        predictionCol="cluster",
        k=num_clusters,
        maxIter=iterations,
        tol=1e-9,
    )
    fit_tasks = (
        partial(estimator.fit, points, {estimator.seed: seed + n})
        for n in range(_NUM_KMEANS_RUNS)
    )
    models = run_concurrently(vectors.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = best_model.transform(points).drop("point")
    num_empty = num_clusters - sum(size > 0 for size in best_model.summary.clusterSizes)
    converged = best_model.summary.numIter < iterations
    return (
        _fill_empty_clusters(clustered, num_empty, num_clusters)
        if num_empty
        else clustered
    ), converged


def _fill_empty_clusters(
    clustered: DataFrame, num_empty: int, next_cluster_id: int
) -> DataFrame:
    """Move ``num_empty`` vectors into singleton clusters without emptying any existing cluster.

    K-means can produce empty clusters. Splitting off a vector never increases the total distance.
    """
    representatives = clustered.groupBy("cluster").agg(
        F.min("first_client").alias("first_client")
    )
    candidates = clustered.join(
        representatives, ["cluster", "first_client"], "left_anti"
    )
    sorted_candidates = candidates.orderBy(desc("clients"), "first_client")
    selected = sorted_candidates.select("first_client").limit(num_empty)
    reassigned = add_row_numbers(
        selected, ["first_client"], "own_cluster", start=next_cluster_id
    )
    return (
        clustered.join(reassigned, "first_client", "left")
        .withColumn("cluster", coalesce("own_cluster", "cluster"))
        .drop("own_cluster")
    )
