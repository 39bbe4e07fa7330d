"""Compare estimates with exact results on inputs large enough for the sketches to be approximate."""

import numpy as np
import pytest

from tests.building import make_df, line, lines
from tests.comparing import to_multiset, rows
from tillroll import schemas
from tillroll.models.neighbours import find_similar_clients
from tillroll.operators import sketches
from tillroll.operators.tiling import TileSize


def test_product_reach_is_within_tolerance_and_ignores_duplicates(spark):
    sales_df = spark.range(90_000).selectExpr(
        "if(id < 6, 'RARE', 'COMMON') AS name",
        "id div 3 AS client",
        "string(id % 3) AS ticket_id",
    )
    common, rare = sketches.estimate_product_reach(sales_df).orderBy("name").collect()
    assert rare == ("RARE", 6, 2, 6)
    assert common[1:] == pytest.approx((89_994, 29_998, 89_994), rel=0.05)
    result_df = sketches.estimate_product_reach(sales_df.union(sales_df).repartition(5))
    assert rows(result_df, "client_estimate", "ticket_estimate") == to_multiset(
        common[2:], rare[2:]
    )


def test_trailing_estimate_counts_distinct_clients(spark):
    visits = [(0, 1), (0, 1), (0, 2), (6, 1), (6, 3), (7, 4)]
    history_df = lines(
        *(
            line("A", on=day_offset, client=client, mall=None)
            for day_offset, client in visits
        )
    )
    result_df = sketches.estimate_trailing_clients(
        sketches.build_daily_client_sketches(history_df), [7]
    )
    assert [row.client_estimate for row in result_df.orderBy("end_date").collect()] == [
        2,
        3,
        3,
    ]


def test_daily_sketch_size_is_bounded(spark):
    history_df = spark.range(120_000).selectExpr(
        "'1' AS mall",
        "date_from_unix_date(int(id % 2)) AS purchase_date",
        "id % 99999 AS client",
    )
    daily_sketches_df = sketches.build_daily_client_sketches(history_df)
    assert all(len(row.clients) < 66_000 for row in daily_sketches_df.collect())
    actual = (
        sketches.estimate_trailing_clients(daily_sketches_df, [2])
        .orderBy("end_date")
        .collect()
    )
    assert [row.client_estimate for row in actual] == pytest.approx(
        [60_000, 99_999], rel=0.05
    )


def test_quantiles_are_observed_totals_within_rank_error(spark):
    num_tickets = 20_000
    history_df = spark.range(2 * num_tickets).selectExpr(
        "string(NULL) AS mall",
        "1L AS client",
        f"string(id % {num_tickets}) AS ticket_id",
        f"cast(id * 7919 % {num_tickets} / 2 AS decimal(18,2)) AS amount",
    )
    actual = sketches.estimate_basket_quantiles(history_df).collect()
    assert [(row.pct, row.ticket_count) for row in actual] == [
        (pct, num_tickets) for pct in (25, 50, 75, 90, 99)
    ]
    for row in actual:
        assert row.ticket_total % 1 == 0
        assert (
            abs(int(row.ticket_total) + 1 - num_tickets * row.pct / 100)
            <= 0.005 * num_tickets
        )


def test_finds_heavy_hitters_among_many_rare_products(spark):
    num_lines = 100_000
    name_expr = """CASE WHEN id % 500 = 0 THEN 'JUST ENOUGH' WHEN id % 1020 = 1 THEN 'TOO FEW'
                   WHEN id % 4 = 2 THEN 'BAG' ELSE string(id) END AS name"""
    actual = sketches.find_heavy_hitters(
        spark.range(num_lines).selectExpr(name_expr)
    ).collect()
    assert {row.total_lines for row in actual} == {num_lines}
    assert {row.name: row.line_estimate for row in actual} == pytest.approx(
        {"BAG": num_lines / 4, "JUST ENOUGH": num_lines / 500}, abs=0.001 * num_lines
    )


def test_similar_client_search_has_high_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(9000, 10)).astype(np.float32)
    vectors[6000:] = vectors[0]
    vectors_df = make_df(
        schemas.CLIENT_VECTORS_SCHEMA, [*enumerate(vectors), (-1, [0.0] * 10)]
    )
    actual = (
        find_similar_clients(vectors_df, size=TileSize(rows=300))
        .orderBy("client", "rank")
        .toArrow()
    )
    clients, ranks, neighbours, cosines = (
        column.to_numpy().reshape(-1, 5) for column in actual.columns
    )

    assert (clients[:, 0] == np.arange(9000)).all() and (ranks == np.arange(1, 6)).all()
    assert (clients != neighbours).all() and (np.diff(np.sort(neighbours)) > 0).all()
    assert (np.diff(cosines) <= 0).all()
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    np.testing.assert_allclose(
        cosines,
        (unit_vectors[clients] * unit_vectors[neighbours]).sum(axis=2),
        atol=1e-12,
    )
    # Each client is most similar to itself, so its fifth neighbour has the sixth-highest cosine.
    fifth_neighbour_cosines = np.sort(unit_vectors[:1000] @ unit_vectors.T)[:, [-6]]
    assert (cosines[:1000] >= fifth_neighbour_cosines - 1e-6).mean() > 0.95


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_neighbours_when_fewer_than_k_exist(spark, size):
    vectors_df = make_df(
        schemas.CLIENT_VECTORS_SCHEMA, [(n, [1.0, float(n)]) for n in range(size)]
    )
    assert find_similar_clients(vectors_df).count() == size * (size - 1)
