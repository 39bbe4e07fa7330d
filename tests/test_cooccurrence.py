"""Test co-occurrence counts and the operators built on them against brute-force results.

The segment size is kept small so that the inputs cover regular groups, groups split into
segments and groups stored as bitsets.
"""

import itertools
import math
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from tests.awkward_tables import write_tables
from tests.building import COUNTS_SCHEMA, make_df, line, lines
from tests.comparing import to_multiset, rows
from tests.executions import rows_made
from tillroll.operators import baskets, co_purchase, cooccurrence, graph
from tillroll.queries import get_all_queries

pytestmark = pytest.mark.usefixtures("several_partitions")

SEGMENT_SIZE = 6


def make_random_groups(seed, num_small_groups):
    rng = random.Random(seed)
    small_groups = [
        rng.sample(range(12), rng.randint(1, 5)) for _ in range(num_small_groups)
    ]
    return small_groups + [
        rng.sample(range(-20, 40), size) for size in (50, 30, 20, 16, 9, 8, 7)
    ]


def groups_to_lines_df(groups):
    sales = [
        line(f"P{n}", ticket_id=key) for key, group in enumerate(groups) for n in group
    ]
    return lines(*sales, *sales[:40], line("P1", -1, ticket_id="only a return"))


def count_itemsets(groups, size):
    named_groups = (sorted(f"P{n}" for n in group) for group in groups)
    return Counter(
        itemset
        for names in named_groups
        for itemset in itertools.combinations(names, size)
    )


def count_cooccurrences(groups):
    return Counter(
        pair for group in groups for pair in itertools.permutations(group, 2)
    )


def groups_to_counts_df(groups):
    return make_df(
        COUNTS_SCHEMA,
        [(c, n, 1 + (c + n) % 3) for c, group in enumerate(groups) for n in group],
    )


def test_sum_pairs_is_correct_with_chunking_and_early_flush():
    groups = make_random_groups(1, 50) + [[], [3]]
    items = pa.array(groups, pa.list_(pa.int32()))
    batches = pa.table({"left": items, "right": items}).to_batches(max_chunksize=7)
    actual = Counter()
    for batch in cooccurrence.sum_pairs(
        batches, both_orders=True, chunk_pairs=20, held_pairs=30
    ):
        for row in batch.to_pylist():
            actual.update(
                {(row["item"], n): c for n, c in zip(row["other"], row["together"])}
            )
    assert actual == count_cooccurrences(groups)


def test_sum_pairs_uses_bounded_memory_when_pairs_exceed_buffer():
    items = pa.array(
        [range(n, n + 100) for n in range(0, 200_000, 100)], pa.list_(pa.int32())
    )
    batches = pa.table({"left": items, "right": items}).to_batches()
    tracemalloc.start()
    try:
        result_batches = cooccurrence.sum_pairs(batches, both_orders=True)
        num_pairs = sum(len(batch["other"].flatten()) for batch in result_batches)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_pairs == 2000 * 100 * 99
    assert peak_bytes < 400e6


def test_bought_together_counts_baskets_of_every_size():
    groups = make_random_groups(2, 60)
    item_counts = count_itemsets(groups, 1)
    expected = {
        (a, b): (
            n,
            n / item_counts[a,],
            n / item_counts[b,],
            n * len(groups) / item_counts[a,] / item_counts[b,],
        )
        for (a, b), n in count_itemsets(groups, 2).items()
        if n >= 3
    }
    actual = baskets.bought_together(
        groups_to_lines_df(groups), 3, SEGMENT_SIZE
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(expected.keys())
    assert all(row[2:] == pytest.approx(expected[row[:2]]) for row in actual)


def test_frequent_itemsets_have_no_size_limit():
    rng = random.Random(3)
    groups = [rng.sample(range(12), rng.randint(1, 9)) for _ in range(40)]
    groups += [list(range(7))] * 5
    result_df = baskets.frequent_product_sets(
        groups_to_lines_df(groups), 0.1, 2, SEGMENT_SIZE
    )
    assert rows(result_df) == to_multiset(
        *(
            (names, size, n, n / len(groups))
            for size in range(1, 10)
            for names, n in count_itemsets(groups, size).items()
            if n >= 5
        )
    )


def test_similar_products_are_exact_when_linked_only_by_heavy_buyers():
    groups = make_random_groups(4, 15)
    buyer_counts = Counter(itertools.chain(*groups))
    pair_counts = count_cooccurrences(groups)
    expected = []
    for a in buyer_counts:
        cosines = {
            b: pair_counts[a, b] / math.sqrt(buyer_counts[a] * buyer_counts[b])
            for b in buyer_counts
        }
        top_k = sorted(
            (-round(cosine, 9), b) for b, cosine in cosines.items() if cosine
        )[:2]
        expected += [
            (a, rank, b, pair_counts[a, b]) for rank, (_, b) in enumerate(top_k, 1)
        ]
    result_df = co_purchase.find_similar_products(
        groups_to_counts_df(groups), k=2, segment_size=SEGMENT_SIZE
    )
    assert rows(result_df.drop("cosine")) == to_multiset(*expected)


def test_co_purchase_recommendations_exclude_purchased_products():
    groups = make_random_groups(5, 15)
    pair_counts = count_cooccurrences(groups)
    expected = []
    for client, group in enumerate(groups):
        scores = Counter()
        for item_id in group:
            for _, other_id in sorted(
                (-n, b) for (a, b), n in pair_counts.items() if a == item_id
            )[:3]:
                scores[other_id] += (1 + (client + item_id) % 3) * pair_counts[
                    item_id, other_id
                ]
        top_k = sorted((-score, n) for n, score in scores.items() if n not in group)[:2]
        expected += [
            (client, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    result_df = co_purchase.recommend_by_co_purchase(
        groups_to_counts_df(groups), 2, 3, SEGMENT_SIZE
    )
    assert rows(result_df) == to_multiset(*expected)


def test_client_buying_every_product_does_not_cause_pair_explosion(spark):
    num_products = 30_000
    counts_df = spark.range(num_products).selectExpr("0L AS client", "id AS item_id")
    result_df = co_purchase.find_similar_products(counts_df, k=1)
    assert rows(result_df.groupBy("other_id").count()) == to_multiset(
        (0, num_products - 1), (1, 1)
    )


def test_connected_components_span_long_chains():
    chain = random.Random(6).sample(range(100), 100)
    edges = [*itertools.pairwise(chain), (201, 200), (202, 201), (200, 202)]
    result_df = graph.find_connected_components(make_df("item int, other int", edges))
    assert rows(result_df) == to_multiset(
        *((n, 0) for n in range(1, 100)), (201, 200), (202, 200)
    )


def test_pagerank_uses_edge_weights():
    edges_df = make_df("item int, other int, weight bigint", [(1, 2, 3), (2, 3, 1)])
    actual = (
        graph.pagerank(edges_df, "weight", iterations=1, damping=0.85)
        .orderBy("item")
        .collect()
    )
    assert [row.links for row in actual] == [1, 2, 1]
    inflows = [0.75 / 3, 2 / 3, 0.25 / 3]
    assert [row.centrality for row in actual] == pytest.approx(
        [0.05 + 0.85 * x for x in inflows]
    )


@pytest.mark.parametrize(
    "name",
    [
        "bought_together",
        "frequent_product_sets",
        "product_families",
        "product_centrality",
    ],
)
def test_purchase_history_is_scanned_once(spark, tmp_path, name):
    folder = write_tables(tmp_path, size=25)
    with rows_made(spark, "PushedFilters: [IsNotNull(units)") as scan_row_counts:
        get_all_queries()[name](spark, folder).collect()
    assert scan_row_counts == [100]
