"""Tests for the factor model against dense NumPy reference implementations."""

import numpy as np
import pytest

from tests.building import CATALOG_SCHEMA, COUNTS_SCHEMA, clients, make_df
from tests.comparing import to_multiset, rows
from tests.executions import rows_made
from tillroll import schemas
from tillroll.models import scoring, segments
from tillroll.models.factors import FactorModel
from tillroll.operators.tiling import TileSize
from tillroll.workspace import stage

pytestmark = pytest.mark.usefixtures("spark")

RNG = np.random.default_rng(7)
X, Y = (
    RNG.normal(size=(size, 10)).astype(np.float32).astype(float) for size in (23, 17)
)
X[3], X[4], Y[5:9], Y[16] = 0, X[2], Y[1], 0
SCORES = sum(np.outer(X[:, i], Y[:, i]) for i in range(10))
PURCHASES = RNG.integers(1, 4, SCORES.shape) * (RNG.random(SCORES.shape) < 0.4)
PURCHASES[0], PURCHASES[1, 2:] = 1, 2

parametrize_tile_sizes = pytest.mark.parametrize(
    "size", [TileSize(), TileSize(rows=3, cells=9)], ids=str
)


def make_factor_model(client_vectors, product_vectors):
    invalid_vectors = [(98, [1.0] * 9), (99, [float("nan")] * 10)]
    return FactorModel.from_tables(
        make_df(
            schemas.CLIENT_VECTORS_SCHEMA,
            [*enumerate(client_vectors.tolist()), *invalid_vectors],
        ),
        make_df(
            schemas.PRODUCT_VECTORS_SCHEMA,
            [*enumerate(product_vectors.tolist()), *invalid_vectors],
        ),
    )


def matrix_to_counts_df(matrix, *extra_rows):
    return make_df(
        COUNTS_SCHEMA,
        [*((c, p, matrix[c, p]) for c, p in np.argwhere(matrix)), *extra_rows],
    )


def reference_top_k(scores, purchases, k):
    for row in range(len(scores)):
        candidates = sorted(
            (-scores[row, n], n) for n in np.flatnonzero(purchases[row] == 0)
        )
        yield from (
            (row, rank, n, -score) for rank, (score, n) in enumerate(candidates[:k], 1)
        )


def reference_als_solve(purchases, fixed_factors):
    def solve_row(row):
        weighted_factors = fixed_factors.T * (1 + 40 * row)
        regularization = np.count_nonzero(row) * np.eye(10)
        return np.linalg.solve(
            weighted_factors @ fixed_factors + regularization,
            weighted_factors @ (row > 0),
        )

    return np.array([solve_row(row) for row in purchases])


def compute_als_loss(purchases, x, y):
    preferences = purchases > 0
    weighted_error = ((1 + 40 * purchases) * (preferences - x @ y.T) ** 2).sum()
    return (
        weighted_error
        + preferences.sum(1) @ (x**2).sum(1)
        + preferences.sum(0) @ (y**2).sum(1)
    )


def assert_minimizes_loss(purchases, x, y):
    np.testing.assert_allclose(x, reference_als_solve(purchases, y), atol=1e-3)
    assert compute_als_loss(
        purchases, x, reference_als_solve(purchases.T, x)
    ) > 0.99 * compute_als_loss(purchases, x, y)
    assert compute_als_loss(purchases, x, y) < compute_als_loss(purchases, 0 * x, 0 * y)


def collect_feature_matrix(vectors_df):
    return np.array(
        [row.features for row in vectors_df.orderBy(vectors_df.columns[0]).collect()]
    )


@parametrize_tile_sizes
def test_scores_all_products_for_requested_clients(size):
    model = make_factor_model(X, Y).for_clients(clients(2, 2, 3, 99, 500, None))
    assert rows(scoring.score_products(model, size)) == to_multiset(
        *((c, p, SCORES[c, p]) for c in (2, 3) for p in range(len(Y)))
    )


@parametrize_tile_sizes
def test_top_k_products_and_clients_break_ties_by_id(size):
    model = make_factor_model(X, Y)
    purchases_df = matrix_to_counts_df(PURCHASES, (500, 1, 1), (2, 500, 1))
    assert rows(scoring.top_products_per_client(model, 5, size=size)) == to_multiset(
        *reference_top_k(SCORES, 0 * PURCHASES, 5)
    )
    assert rows(
        scoring.top_products_per_client(model, 5, purchases_df, size)
    ) == to_multiset(*reference_top_k(SCORES, PURCHASES, 5))
    assert rows(
        scoring.top_clients_per_product(model, 12, purchases_df, size)
    ) == to_multiset(*reference_top_k(SCORES.T, PURCHASES.T, 12))


@parametrize_tile_sizes
def test_percentile_ranks_count_only_strictly_higher_scores(size):
    percentile_ranks = (SCORES[:, None, :] > SCORES[:, :, None]).sum(axis=2) / len(Y)
    result_df = scoring.compute_percentile_ranks(
        make_factor_model(X, Y), matrix_to_counts_df(PURCHASES, (2, 99, 1)), size
    )
    weighted_ranks = (percentile_ranks * PURCHASES).sum(1) / PURCHASES.sum(1)
    expected = zip(
        range(len(X)), (PURCHASES > 0).sum(1), PURCHASES.sum(1), weighted_ranks
    )
    np.testing.assert_allclose(result_df.orderBy("client").collect(), list(expected))


def test_recommends_only_products_in_catalog():
    catalog_df = make_df(CATALOG_SCHEMA, [(6, "SIX"), (5, "FIVE"), (500, "NO VECTOR")])
    result_df = scoring.recommend(make_factor_model(X[:1], Y), catalog_df)
    assert rows(result_df, "rank", "name") == to_multiset((1, "FIVE"), (2, "SIX"))


@pytest.mark.parametrize("unbought", [False, True])
def test_prunes_low_norm_products_that_cannot_reach_top_k(spark, unbought):
    rng = np.random.default_rng(3)
    x, y = (rng.integers(1, 64, (size, 10)) / 64 for size in (200, 640))
    y[16:] /= 1024
    # Client 0 has only negative scores, client 1 ties on every product and, when `unbought`
    # is set, client 2 has already purchased all the high-norm products.
    x[0], x[1], y[3] = -x[0], 0, y[2]
    purchases = np.zeros((len(x), len(y)), int)
    purchases[2, :16] = purchases[5:, 4] = unbought
    purchases_df = matrix_to_counts_df(purchases) if unbought else None
    with rows_made(spark, "FlatMapCoGroupsInArrow") as scored_row_counts:
        top_k_df = scoring.top_products_per_client(
            make_factor_model(x, y), bought=purchases_df, size=TileSize(rows=128)
        )
        actual = sorted(map(tuple, top_k_df.collect()))
    assert actual == sorted(reference_top_k(x @ y.T, purchases, 5))
    assert 5 * len(x) <= sum(scored_row_counts) < 6 * len(x)


def test_kmeans_iterates_until_assignments_converge(monkeypatch):
    monkeypatch.setattr(segments, "_FIRST_ITERATIONS", 1)
    vectors = (
        np.random.default_rng(9).normal(size=(600, 10)).astype(np.float32).astype(float)
    )
    result = segments.segment_clients(make_factor_model(vectors, Y))
    centroids = np.array([row["mean"] for row in result.segments.collect()])
    min_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2).min(axis=1)
    assigned_distances = np.array(
        [row.distance for row in result.members.orderBy("client").collect()]
    )
    assert (assigned_distances <= min_distances + 1e-9).mean() >= 0.97


def test_segments_are_compact_and_numbered_by_min_client_id():
    rng = np.random.default_rng(8)
    noise = rng.normal(size=(600, 10))
    vectors = (rng.normal(size=(12, 10)) * 2)[rng.integers(12, size=600)] + noise
    vectors[400:] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    result = segments.segment_clients(make_factor_model(vectors, Y))
    _, labels, assigned_distances = np.array(
        result.members.orderBy("client").collect()
    ).T

    assert list(dict.fromkeys(labels)) == list(range(1, 13))
    assert (labels[400:] == 1).all()
    centroids = np.array([vectors[labels == n].mean(0) for n in range(1, 13)])
    segment_rows = result.segments.orderBy("segment").collect()
    np.testing.assert_allclose([row["mean"] for row in segment_rows], centroids)
    assert sum(row["size"] for row in segment_rows) == 600
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        assigned_distances, distances[range(600), labels.astype(int) - 1], atol=1e-9
    )
    assert (assigned_distances <= distances.min(1) + 1e-9).mean() >= 0.97
    assert (assigned_distances**2).sum() < 1.5 * (noise[:400] ** 2).sum()


@pytest.mark.parametrize("distinct, expected", [(3, 3), (13, 12)])
def test_segment_count_is_capped_by_distinct_vector_count(distinct, expected):
    vectors = np.repeat(4.0 ** np.arange(distinct)[:, None] * np.ones(10), 2, axis=0)
    result = segments.segment_clients(make_factor_model(vectors, Y))
    assert rows(result.members.select("segment").distinct()) == to_multiset(
        *zip(range(1, expected + 1))
    )
