"""Test the execution cost of attributing purchases to recommendations."""

from tests.building import make_df, line, lines, minutes_after_noon
from tests.comparing import to_multiset, rows
from tests.executions import rows_made
from tillroll.operators.uptake import compute_recommendation_uptake

SERVED_SCHEMA = """
    request_id bigint, requested_at timestamp, client bigint, rank bigint, item_id bigint,
    name string
"""


def test_unrecommended_purchases_are_filtered_before_aggregation(spark):
    served_df = make_df(SERVED_SCHEMA, [(7, minutes_after_noon(0), 1, 1, 100, "TEA")])
    unmatched_lines = [line("TEA", on=2, client=n) for n in range(2, 50)]
    unmatched_lines += [line(f"P{n}", on=2) for n in range(50)]
    with rows_made(spark, "HashAggregate") as agg_row_counts:
        uptake_df = compute_recommendation_uptake(
            served_df, lines(line("TEA", units=3, on=2), *unmatched_lines)
        )
        actual = rows(
            uptake_df, "request_id", "ticket_count", "units", "days_to_purchase"
        )
    assert actual == to_multiset((7, 1, 3, 2))
    assert max(agg_row_counts) == 1
