"""Approximate nearest neighbours of clients by cosine similarity, using an inverted-file index.

Each client is assigned to the cell of the nearest of about sqrt(n) centroids (landmarks), and
probes only the cells of its few nearest centroids. Centroids are sampled from the client vectors,
so dense regions get more cells.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from tillroll.functions.vectors import vector_key
from tillroll.models.kernels import to_list_array, to_matrix, nearest
from tillroll.operators.ranking import DEFAULT_TOP_K, get_top_k_rows
from tillroll.operators.tiling import TileSize, apply_to_tiles
from tillroll.session import parallelism
from tillroll.workspace import checkpoint

# Centroids are broadcast. This many vectors of ten doubles take 5 MB.
MAX_CENTROIDS = 1 << 16

_MIN_CELL_SIZE = 256


def find_similar_clients(
    clients: DataFrame,
    k: int = DEFAULT_TOP_K,
    probes: int = 24,
    size: TileSize = TileSize(),
) -> DataFrame:
    """Return ``k`` neighbours and their exact cosine similarity per client with a non-zero vector.

    ``probes`` is the number of cells searched per client; higher values improve recall. A vector
    shared by several clients is queried once and indexed at most ``k + 1`` times, which is enough
    to give each of them ``k`` neighbours.
    """
    clients = clients.filter(exists("features", lambda x: x != 0)).select(
        "client", "features", vector_key(col("features")).alias("vector")
    )
    points = checkpoint(get_top_k_rows(clients, ["vector"], ["client"], k + 1))
    tile_matches = _search_neighbours(points, k + 1, probes, size)

    top_matches = F.slice(
        sort_array(flatten(collect_list("nearest")), asc=False), 1, k + 1
    )
    vector_matches = (
        tile_matches.groupBy("client")
        .agg(top_matches.alias("nearest"))
        .join(points, "client")
    )
    neighbours = F.filter(
        "nearest", lambda match: match["other_client"] != col("client")
    )
    return (
        clients.join(vector_matches.select("vector", "nearest"), "vector")
        .select("client", posexplode(F.slice(neighbours, 1, k)).alias("index", "match"))
        .select(
            "client",
            (col("index") + 1).cast("bigint").alias("rank"),
            "match.other_client",
            "match.cosine",
        )
    )


def _search_neighbours(
    points: DataFrame, k: int, probes: int, size: TileSize
) -> DataFrame:
    """Find the ``k`` ``nearest`` points per probed tile for the first client of each vector."""
    spark = points.sparkSession
    is_query = col("rank") == 1
    centroids = spark.sparkContext.broadcast(
        _sample_centroids(points.filter(is_query), probes)
    )
    num_cells = len(centroids.value) or 1

    vectors = points.select("client", col("features").cast("array<double>"), "rank")
    indexed = checkpoint(
        vectors.repartition(min(num_cells, parallelism(spark)), "client").mapInArrow(
            partial(_assign_nearest_cells, landmarks=centroids, probes=probes),
            "client bigint, features array<double>, rank bigint, cells array<bigint>",
        )
    )
    members = indexed.select("client", "features", col("cells")[0].alias("cell"))
    queries = indexed.filter(is_query).select(
        "client", "features", explode("cells").alias("cell")
    )

    # There is one row per centroid, so the grids can be broadcast.
    row_blocks = _blocks(queries, "rows", size)
    column_blocks = _blocks(members, "columns", size)
    grids = broadcast(checkpoint(row_blocks.join(column_blocks, "cell")))
    return apply_to_tiles(
        _replicate_to_tiles(queries.join(grids, "cell"), own="rows", across="columns"),
        _replicate_to_tiles(members.join(grids, "cell"), own="columns", across="rows"),
        "tile",
        num_cells,
        partial(_find_nearest_in_tile, k=k),
        "client bigint, nearest array<struct<cosine: double, other_client: bigint>>",
    )


def _blocks(df: DataFrame, output_col: str, size: TileSize) -> DataFrame:
    """Count the tile-sized blocks needed to hold each cell's queries or members."""
    return df.groupBy("cell").agg(ceil(F.count("*") / size.rows).alias(output_col))


def _replicate_to_tiles(df: DataFrame, own: str, across: str) -> DataFrame:
    """Hash each client to a block on its cell's ``own`` axis and replicate it along ``across``."""
    replicated = df.withColumns(
        {
            f"in_{own}": pmod(xxhash64("client"), col(own)),
            f"in_{across}": explode(sequence(lit(0), col(across) - 1)),
        }
    )
    grid_index = col("in_rows") * col("columns") + col("in_columns")
    # A prime stride above the cell count keeps ids unique and spreads a cell's tiles across tasks.
    tile_id = col("cell") + grid_index * (MAX_CENTROIDS + 1)
    return replicated.select("client", "features", tile_id).toDF(
        "client", "features", "tile"
    )


def _sample_centroids(vectors: DataFrame, probes: int) -> np.ndarray:
    """Sample enough centroids to balance the cost of selecting cells against searching them."""
    count = max(vectors.count(), 1)
    num_centroids = max(
        1, min(count // _MIN_CELL_SIZE, math.isqrt(count * probes), MAX_CENTROIDS)
    )
    oversampled = vectors.sample(
        min(1.0, (2 * num_centroids + _MIN_CELL_SIZE) / count), seed=0
    )
    return to_matrix(
        oversampled.orderBy(xxhash64("client"))
        .limit(num_centroids)
        .toArrow()["features"]
    )


def _assign_nearest_cells(
    batches: Iterator[pa.RecordBatch], landmarks: Broadcast, probes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, _ = nearest(to_matrix(batch["features"]), landmarks.value, probes)
        yield batch.append_column("cells", to_list_array(cells.ravel(), len(batch)))


def _find_nearest_in_tile(seekers: pa.Table, members: pa.Table, k: int) -> pa.Table:
    indices, cosines = nearest(
        to_matrix(seekers["features"]), to_matrix(members["features"]), k
    )
    matches = pa.StructArray.from_arrays(
        [cosines.ravel(), members["client"].to_numpy()[indices.ravel()]],
        names=["cosine", "other_client"],
    )
    return pa.table(
        {"client": seekers["client"], "nearest": to_list_array(matches, len(seekers))}
    )
