"""Algorithms on undirected graphs, given as edge lists with ``item`` and ``other`` columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tillroll.operators.joins import null_safe_join
from tillroll.session import parallelism
from tillroll.workspace import stage

_ITERATIONS_PER_CHECKPOINT = 5
_EDGES_PER_SLICE = 1 << 16


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``item`` to its ``root``, the smallest node in its connected component.

    Each batch of edges is first reduced to local stars. Large-star and small-star steps then
    alternate until every component is one star (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). Long paths converge in few iterations, and the edge count never grows.
    """
    rebalanced = edge_list.selectExpr("bigint(item)", "bigint(other)").hint("rebalance")
    edges = stage(
        rebalanced.mapInArrow(_build_local_stars, "high bigint, low bigint"), "edges"
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "edges")
    return edges.toDF("item", "root")


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node to the smallest node of its component within the batch."""
    for batch in batches:
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        roots = np.arange(len(nodes))
        while np.ptp(edge_roots := roots[endpoints].reshape(2, -1), axis=0).any():
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_leaf = roots != np.arange(len(nodes))
        yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]})


def _get_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = null_safe_join(edges, _get_min_neighbour(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = null_safe_join(edges, _get_min_neighbour(edges, "high"), "high")
    return joined.select(source.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter("is_high = 1 AND links > 1").isEmpty()


def pagerank(
    edge_list: DataFrame, weight_col: str, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank, returning ``item``, its degree (``links``) and ``centrality``.

    Edges are bidirectional, so there are no dangling nodes and the ranks sum to one. Edges are
    partitioned once, with high-degree nodes salted, and only ranks are shuffled in each iteration.
    Contributions to a high-degree node are aggregated map-side before the shuffle.
    """
    forward_edges = stage(edge_list.select("item", "other", weight_col), "links")
    edges = forward_edges.union(forward_edges.select("other", "item", weight_col))
    nodes = stage(
        edges.groupBy("item").agg(
            count("*").alias("links"), F.sum(weight_col).alias("total")
        ),
        "nodes",
    )
    num_salts = ceil(col("links") / _EDGES_PER_SLICE)
    edges = (
        null_safe_join(edges, nodes, "item")
        .select(
            "item",
            pmod(xxhash64("other"), num_salts).alias("slice"),
            "other",
            weight_col,
        )
        .repartition(parallelism(edge_list.sparkSession), "item", "slice")
        .persist()
    )
    num_nodes = max(nodes.count(), 1)
    ranks = nodes.withColumn("centrality", lit(1 / num_nodes))
    incoming_rank = F.sum(col("centrality") * col(weight_col) / col("total"))
    for iteration in range(1, iterations + 1):
        salted_ranks = ranks.withColumn(
            "slice", explode(sequence(lit(0), num_salts - 1))
        )
        # The graph is symmetric, so recompute degree and weight from incoming edges to avoid a join.
        ranks = (
            edges.join(salted_ranks.hint("shuffle_hash"), ["item", "slice"])
            .groupBy("other")
            .agg(
                count("*").alias("links"),
                F.sum(weight_col).alias("total"),
                ((1 - damping) / num_nodes + damping * incoming_rank).alias(
                    "centrality"
                ),
            )
            .withColumnRenamed("other", "item")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            ranks = stage(ranks, "ranks")
    edges.unpersist()
    return ranks.select("item", "links", "centrality")
