"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Each block of candidates is indexed as one sorted list per dimension and sign. The lists are scanned
sequentially in descending order. The values seen so far give a lower bound on each candidate's
score, and the last value read from each list gives an upper bound. A query terminates once no other
candidate can enter its top k; only those k are then scored exactly (Fagin, Lotem and Naor, "Optimal
Aggregation Algorithms for Middleware", 2003).

Queries and candidates are both partitioned into blocks, so neither has to fit on one machine. Scans
terminate early when a few candidates dominate. Dense, similar vectors need an almost full scan.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number, transform, when

from tillroll.operators.tiling import Grid, TileSize
from tillroll.workspace import stage

TILE_SIZE = TileSize(rows=1 << 12, cells=1 << 24)

# Scan depths at which the bounds are checked, as fractions of the list length.
_SCAN_DEPTH_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 7 / 8, 63 / 64, 1)
_QUERY_BATCH_SIZE = 256

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is null, NaN or infinite."""

    def quantise_component(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x.cast("double") * scale))

    return transform(embedding, quantise_component)


def search_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, tile_size: TileSize = TILE_SIZE
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. Self-matches by id are excluded.
    Ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, vector or component are dropped. Short and empty vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Scores are clamped
    to the int64 range. Empty input returns no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = stage(_filter_valid_vectors(queries), "queries")
    candidates = _filter_valid_vectors(candidates)
    grid = Grid.covering(queries, candidates, tile_size)
    hits = grid.apply(
        grid.spread_left(queries, "vec_id"),
        grid.spread_right(candidates, "vec_id"),
        lambda query_block, candidate_block: _search_tile(
            query_block, candidate_block, k
        ),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


class SortedLists:
    """An index over a block of vectors, with one descending list per dimension and sign."""

    def __init__(self, vectors: np.ndarray):
        # An extra list, worth less than one score unit, breaks ties in favour of the earlier row.
        tie_breaker = np.arange(len(vectors))[::-1, None]
        signed = np.hstack(
            [vectors * len(vectors), -vectors * len(vectors), tie_breaker]
        )
        self._rows = np.argsort(-signed, axis=0, kind="stable")
        self._values = np.take_along_axis(signed, self._rows, axis=0)

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices (unordered) and the scan depth it reached."""
        num_rows, num_lists = self._values.shape
        ones = np.ones((len(queries), 1), queries.dtype)
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0), ones])
        top_rows = np.empty((len(queries), k), np.intp)
        depths = np.empty(len(queries), np.intp)

        # An unseen value is bounded by the last value scanned and the minimum of its list.
        min_values = np.tile(self._values[-1], (num_rows, 1))
        active, prev_depth = np.arange(len(queries)), 0
        for depth in sorted(
            {math.ceil(num_rows * fraction) for fraction in _SCAN_DEPTH_FRACTIONS}
        ):
            min_values[self._rows[prev_depth:depth], np.arange(num_lists)] = (
                self._values[prev_depth:depth]
            )
            lower_bounds = weights[active] @ min_values.T
            upper_bounds = (
                weights[active] @ np.maximum(min_values, self._values[depth - 1]).T
            )
            can_qualify = (
                upper_bounds >= np.partition(lower_bounds, -k, axis=1)[:, -k, None]
            )
            is_done = can_qualify.sum(axis=1) == k
            top_rows[active[is_done]] = np.nonzero(can_qualify[is_done])[1].reshape(
                -1, k
            )
            depths[active[is_done]] = depth
            active, prev_depth = active[~is_done], depth
            if not len(active):
                break
        return top_rows, depths


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _search_tile(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    if not (len(query_block) and len(candidate_block)):
        return _HITS_SCHEMA.empty_table()
    dim = max(
        pc.max(pc.list_value_length(block["vector"])).as_py()
        for block in (query_block, candidate_block)
    )
    (query_ids, queries), (ids, vectors) = _deduplicate_by_id(
        query_block, dim
    ), _deduplicate_by_id(candidate_block, dim)
    dtype = _choose_exact_dtype(queries, vectors)
    queries = queries.astype(dtype)
    vectors = vectors.astype(dtype)

    # Fetch one extra candidate, since a query may match itself.
    fetch_k = min(k + 1, len(ids))
    index, rows, scores = SortedLists(vectors), [], []
    for batch in np.split(
        queries, range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
    ):
        top_rows, _ = index.best(batch, fetch_k)
        rows.append(top_rows.ravel())
        scores.append((vectors[top_rows] * batch[:, None, :]).sum(axis=2).ravel())
    clamped = np.clip(np.concatenate(scores), -(2**63), 2**63 - 1).astype(np.int64)
    hits = pa.table(
        [query_ids.repeat(fetch_k), ids[np.concatenate(rows)], clamped],
        schema=_HITS_SCHEMA,
    )
    return hits.filter(pc.not_equal(hits["query_id"], hits["vec_id"]))


def _deduplicate_by_id(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix of each id's lexicographically smallest vector."""
    ids = table["vec_id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    order = np.lexsort([*matrix.T[::-1], ids])
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return unique_ids, matrix[order[first_indices]]


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every score bound exactly."""
    max_l1_norm = np.abs(queries.astype(float)).sum(axis=1).max()
    max_bound = (
        (max_l1_norm + 1)
        * (np.abs(vectors.astype(float)).max(initial=0) + 1)
        * len(vectors)
    )
    return (
        np.float64 if max_bound < 2**52 else np.int64 if max_bound < 2**62 else object
    )
