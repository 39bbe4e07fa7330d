import itertools
import random

import pytest
from pyspark.sql.functions import col, desc

from tests.building import make_df
from tests.comparing import to_multiset, rows
from tillroll.operators.ordering import add_row_numbers, add_running_totals
from tillroll.operators.ranking import (
    build_product_rankings,
    get_top_k_scores,
    with_dense_rank,
)
from tillroll.operators.report import render_report, sales_report

pytestmark = pytest.mark.usefixtures("several_partitions")

TOTALS_SCHEMA = (
    "name string, times_purchased bigint, units bigint, income decimal(38,2)"
)


def test_rows_are_numbered_in_code_point_order():
    names = ["", " ", "Z", "a", "é", "ｚ", "🍋", *map(str, range(50))]
    unordered_df = make_df(
        "name string", zip(random.Random(1).sample(names, len(names)))
    )
    numbered_df = add_row_numbers(unordered_df, ["name"], "number", start=100)
    assert rows(numbered_df) == to_multiset(*zip(sorted(names), itertools.count(100)))


def test_add_row_numbers_handles_empty_input():
    assert add_row_numbers(make_df("name string", []), ["name"], "number").count() == 0


def test_running_totals_accumulate_across_partitions():
    values = list(range(30, -30, -1))
    df = make_df("value bigint", zip(sorted(values)))
    totals_df = add_running_totals(df, [desc("value")], total=col("value"))
    assert rows(totals_df) == to_multiset(*zip(values, itertools.accumulate(values)))


def test_dense_rank_leaves_nulls_unranked():
    ranked_df = with_dense_rank(
        make_df("value int", zip([7, 7, None, 3, 9])), "value", "rank"
    )
    assert rows(ranked_df) == to_multiset((9, 1), (7, 2), (7, 2), (3, 3), (None, None))


def test_rankings_keep_ties_and_compute_share_of_total_income():
    units = [9, 9, 8, 7, 6, 5, 5, 4]
    totals_df = make_df(
        TOTALS_SCHEMA, [(str(n), 1, value, 1) for n, value in enumerate(units)]
    )
    ranked_df = build_product_rankings(totals_df, sections=["units"])
    assert rows(ranked_df, "rank", "metric", "share_pct") == to_multiset(
        *zip([1, 1, 2, 3, 4, 5, 5], units, itertools.repeat(12.5))
    )


@pytest.mark.parametrize("arguments", [{"sections": ["price"]}, {"k": 0}])
def test_rankings_reject_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        build_product_rankings(make_df(TOTALS_SCHEMA, []), **arguments)


def test_top_k_scores_break_ties_by_lowest_item_id():
    scores_df = make_df(
        "client int, item_id int, score double", [(1, -n, 0.5) for n in range(6)]
    )
    assert rows(get_top_k_scores(scores_df), "rank", "item_id") == to_multiset(
        *enumerate(range(-5, 0), start=1)
    )


def test_report_shows_na_shares_when_total_income_is_zero():
    report_df = render_report(sales_report(make_df(TOTALS_SCHEMA, [("X", 1, 0, 0)])))
    assert [row.line for row in report_df.collect()] == [
        "X  -  1     0.00  (n/a %)",
        "X  -  0     0.00  (n/a %)",
        "0.00",
        "X  -  0.00  (n/a %)",
    ]
