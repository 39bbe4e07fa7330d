"""NumPy and Arrow kernels that a task runs on a single tile of vectors.

Matrix multiplication is fast, but its summation order is unspecified, so scores of identical
vectors can differ in the last digit. It is used to compare scores, with such ties restored. Output
scores are summed in a fixed order, which makes them deterministic across tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of scores per chunk. This many doubles fit in the CPU cache.
_CHUNK_CELLS = 1 << 16


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)


def to_list_array(values: np.ndarray | pa.Array, num_rows: int) -> pa.ListArray:
    """Split a flat array into ``num_rows`` equal-length lists."""
    width = len(values) // max(num_rows, 1)
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, values
    )


def all_scores(clients: pa.Table, products: pa.Table) -> pa.Table:
    """Score every client-product pair in the tile."""
    rows, columns = np.indices((len(clients), len(products))).reshape(2, -1)
    left = to_matrix(clients["features"])
    right = to_matrix(products["features"])
    return pa.table(
        {
            "client": clients["id"].take(rows),
            "item_id": products["id"].take(columns),
            "score": _compute_deterministic_scores(left, rows, right, columns),
        }
    )


def best_scores(left: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the tile's top ``k`` candidates for each vector in ``left``; ties go to the lower id.

    A row of ``left`` with a non-null ``skip`` is an exclusion rather than a query vector: it names
    a candidate to exclude for that ``id``.
    """
    queries = left.filter(left["skip"].is_null()).sort_by("id")
    exclusions = left.select(["id", "skip"]).drop_null().sort_by("id")
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix = to_matrix(queries["features"])
    candidate_matrix = to_matrix(candidates["features"])

    skip_query_ids = exclusions["id"].to_numpy()
    skip_candidate_ids = exclusions["skip"].to_numpy()
    in_tile = np.isin(skip_query_ids, query_ids) & np.isin(
        skip_candidate_ids, candidate_ids
    )
    skip_rows = np.searchsorted(query_ids, skip_query_ids[in_tile])
    skip_columns = np.searchsorted(candidate_ids, skip_candidate_ids[in_tile])
    duplicates, originals = _find_duplicate_rows(candidate_matrix)

    top_columns = np.zeros((len(query_ids), k), np.int64)
    top_scores = np.full((len(query_ids), k), -np.inf)
    for chunk, scores in _iter_dot_products(query_matrix, candidate_matrix):
        scores[:, duplicates] = scores[:, originals]
        skip_slice = slice(*np.searchsorted(skip_rows, [chunk.start, chunk.stop]))
        scores[skip_rows[skip_slice] - chunk.start, skip_columns[skip_slice]] = -np.inf
        top_columns[chunk], top_scores[chunk] = _pop_top_k(scores, k)

    rows, ranks = np.nonzero(top_scores > -np.inf)
    columns = top_columns[rows, ranks]
    return pa.table(
        {
            "id": query_ids[rows],
            "rank": ranks + 1,
            "other": candidate_ids[columns],
            "score": _compute_deterministic_scores(
                query_matrix, rows, candidate_matrix, columns
            ),
        }
    )


def higher_scores(histories: pa.Table, products: pa.Table) -> pa.Table:
    """Count the products that outscore each purchase; sum per history, weighted by purchases."""
    client_matrix = to_matrix(histories["features"])
    product_matrix = to_matrix(products["features"])
    bought = histories["bought"].combine_chunks()
    end_offsets = np.cumsum(bought.value_lengths().to_numpy())
    thresholds, purchases = (
        np.split(field.to_numpy(), end_offsets) for field in bought.flatten().flatten()
    )

    weighted_counts = np.zeros(len(client_matrix))
    max_abs = np.abs(product_matrix).max(axis=0, initial=0)
    for chunk, scores in _iter_dot_products(client_matrix, product_matrix):
        scores.sort(axis=1)
        tolerances = (
            np.abs(client_matrix[chunk]) @ max_abs * len(max_abs) * np.finfo(float).eps
        )
        for row, (sorted_scores, tolerance) in enumerate(
            zip(scores, tolerances), chunk.start
        ):
            num_higher = len(sorted_scores) - np.searchsorted(
                sorted_scores, thresholds[row] + tolerance, side="right"
            )
            weighted_counts[row] = num_higher @ purchases[row].astype(float)
    return pa.table({"client": histories["client"], "higher": weighted_counts})


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of up to ``k`` nearest points per query."""
    k = min(k, len(points))
    queries, points = (
        m / np.linalg.norm(m, axis=1, keepdims=True) for m in (queries, points)
    )
    indices = np.zeros((len(queries), k), np.int64)
    cosines = np.zeros((len(queries), k))
    for chunk, scores in _iter_dot_products(queries, points):
        indices[chunk], cosines[chunk] = _pop_top_k(scores, k)
    return indices, cosines.clip(-1, 1)


def _iter_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the pairwise dot products of left and right rows, in chunks of left rows."""
    if len(right):
        chunk_size = max(1, _CHUNK_CELLS // len(right))
        right_t = np.ascontiguousarray(right.T)
        for start in range(0, len(left), chunk_size):
            chunk = slice(start, start + chunk_size)
            yield chunk, left[chunk] @ right_t


def _compute_deterministic_scores(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    terms = (x[rows] * y[columns] for x, y in zip(left.T, right.T))
    return sum(terms, np.zeros(len(rows)))


def _find_duplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate rows and of their first occurrences."""
    _, first_indices, inverse = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    originals = first_indices[inverse.ravel()]
    duplicates = np.flatnonzero(originals != np.arange(len(matrix)))
    return duplicates, originals[duplicates]


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns and values of each row's top ``k`` scores, setting them to -inf in place.

    Ties go to the first column. Rows with fewer than ``k`` finite scores are padded with -inf.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), k), np.int64)
    values = np.empty((len(scores), k))
    for rank in range(k):
        columns[:, rank] = best_columns = scores.argmax(axis=1)
        values[:, rank] = scores[rows, best_columns]
        scores[rows, best_columns] = -np.inf
    return columns, values
