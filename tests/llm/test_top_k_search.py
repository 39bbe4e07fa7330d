import math

import numpy as np
import pytest

from tests.comparing import to_multiset, rows
from tests.llm.corpora import assert_equals_sql, add_conflicting_columns
from tillroll.llm import queries
from tillroll.llm.top_k_search import SortedLists, quantise, search_top_k
from tillroll.operators.tiling import TileSize


def table(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(query_vectors, candidates, k):
    for query_id, query in query_vectors:
        scores = [
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in candidates
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


# A spread of 1 produces many ties; 10**7 needs 64-bit integers and 10**9 needs arbitrary precision.
@pytest.mark.parametrize("spread", [1, 1000, 10**7, 10**9])
def test_search_over_many_tiles_matches_brute_force(spark, spread):
    values = np.random.default_rng(spread).integers(-spread, spread + 1, (200, 5))
    vectors = list(enumerate(values.tolist(), start=-20))
    result_df = search_top_k(
        table(spark, vectors[::3]), table(spark, vectors), 4, TileSize(rows=50)
    )
    assert rows(result_df) == to_multiset(*brute_force_top_k(vectors[::3], vectors, 4))


def test_scan_stops_early_when_unseen_vectors_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(0, 10, (1000, 4))
    vectors[[7, 300, 900]] += 100
    top_indices, depths = SortedLists(vectors).best(
        np.array([[1, 2, 3, 4], [-1, 1, -1, 1]]), k=3
    )
    assert sorted(top_indices[0]) == [7, 300, 900] and depths[0] <= 16 < depths[1]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (4, [1, 2] + [1] * 2000),
        (5, [1, 2]),
    ]
    edge_cases_df = table(
        spark,
        [*valid_rows, (0, [1, 2]), (5, [9, 9]), (6, None), (7, [1, None]), (None, [3])],
    )
    assert rows(
        search_top_k(
            add_conflicting_columns(edge_cases_df),
            add_conflicting_columns(edge_cases_df),
            10,
        )
    ) == to_multiset(*brute_force_top_k(valid_rows, valid_rows, 10))
    empty_df = table(spark, [])
    assert (
        search_top_k(edge_cases_df, empty_df, 3).collect()
        == search_top_k(empty_df, edge_cases_df, 3).collect()
        == []
    )


def test_scores_are_clamped_to_int64_range(spark):
    large_values_df = table(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    result_df = search_top_k(large_values_df.filter("vec_id = 1"), large_values_df, 2)
    assert rows(result_df) == to_multiset((1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63)))


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.0001, None, math.nan, math.inf, -math.inf]
    result_df = spark.createDataFrame([(values,)], "v array<float>").select(
        quantise("v", 1024)
    )
    assert result_df.first()[0] == [512, -1, None, None, None, None]


def test_query_matches_reference_sql(spark, tables):
    sql = queries.get_reference_sql("best_inner_products")
    assert_equals_sql(
        queries.best_inner_products(spark, tables), sql, tables, "embeddings"
    )
