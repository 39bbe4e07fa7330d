from decimal import Decimal

import pytest

from tests.building import clients, day, item, ticket, tickets
from tests.comparing import to_multiset, rows
from tillroll.functions.dates import DayWindow
from tillroll.operators import cleaning
from tillroll.operators.clients import check_clients_exist, build_client_list
from tillroll.operators.lines import (
    build_cleaning_audit,
    flatten_items,
    build_purchase_lines,
    with_ticket_products,
)

pytestmark = pytest.mark.usefixtures("several_partitions")

ONE = Decimal("1.00")
WINDOW = DayWindow.ending("2016-03-01", 3)
EDGE_CASE_ITEMS = [
    item("A,(B)"),
    None,
    item(None),
    item("NO UNITS", None),
    item("NO AMOUNT", 1, None),
    item("a None"),
    item("No(n)e", -1),
    item("ZERO", 0),
]


def test_drop_auxiliary_fields_preserves_null_items():
    raw_df = tickets(ticket(1, item("A"), None), ticket(2, items=None))
    result_df = cleaning.drop_auxiliary_fields(raw_df)
    assert rows(result_df, "items") == to_multiset(([("A", 1, ONE), None],), (None,))


def test_clean_tickets_keeps_tickets_with_no_valid_items():
    raw_df = tickets(
        ticket(1, *EDGE_CASE_ITEMS, mall=None),
        ticket(2, item("None")),
        ticket(3, items=None),
        ticket(4, item("A"), client=None),
    )
    assert rows(cleaning.clean_tickets(raw_df, WINDOW), "seq", "items") == to_multiset(
        (1, [("A,(B)", 1, ONE), ("No(n)e", -1, ONE), ("ZERO", 0, ONE)]),
        (2, []),
        (3, []),
    )


def test_placeholder_field_is_configurable():
    raw_df = tickets(ticket(1, item("None"), item("A") | {"a_data": "None"}))
    assert rows(
        cleaning.drop_placeholder_items(raw_df, "a_data"), "items.name"
    ) == to_multiset((["None"],))


@pytest.mark.parametrize("end", ["2016-03-01", "2016-03-09", "2016-12-31"])
def test_trailing_window_ignores_timezone_offset(end):
    window = DayWindow(day(-2), DayWindow.ending(end, 1).end)
    included_dates = [
        "2016-02-28T00:00:00.000+0100",
        "2016-02-29",
        f"{end}T23:30:00.000-0500",
    ]
    excluded_dates = [
        "2016-02-27T23:59:59.000-0500",
        "2016-02-30",
        "2017-01-01",
        "",
        None,
    ]
    raw_df = tickets(
        *(
            ticket(1, item(f"date {end}"), date_raw=date_raw)
            for date_raw in included_dates + excluded_dates
        )
    )
    assert rows(cleaning.trailing_window(raw_df, window), "date_raw") == to_multiset(
        *zip(included_dates)
    )


def test_purchase_lines_preserve_item_positions_and_duplicates():
    raw_df = tickets(
        *[ticket(1, *EDGE_CASE_ITEMS)] * 2, ticket(2, item("A"), client=None)
    )
    assert rows(
        build_purchase_lines(raw_df), "item_no", "name", "units"
    ) == to_multiset(*[(1, "A.B", 1), (7, "None", -1)] * 2)
    assert rows(with_ticket_products(raw_df), "products") == to_multiset(
        *[(["A.B", "None"],)] * 2, ([],)
    )


def test_flatten_items_can_keep_empty_tickets():
    raw_df = tickets(ticket(1), ticket(2, items=None), ticket(3, None, item("A")))
    assert rows(
        flatten_items(raw_df, keep_empty=True), "seq", "item_no", "name"
    ) == to_multiset((1, 0, None), (2, 0, None), (3, 1, None), (3, 2, "A"))


def test_audit_attributes_each_item_to_first_matching_rule():
    raw_df = tickets(
        ticket(1, *EDGE_CASE_ITEMS),
        ticket(2, item("None"), client=None, date_raw=None),
        ticket(3, None, date_raw="2016-02-30"),
        ticket(4, item("None"), date_raw="2016-03-02"),
    )
    assert rows(
        build_cleaning_audit(raw_df, WINDOW), "outcome", "item_count", "amount"
    ) == to_multiset(
        ("anonymous", 1, 1),
        ("bad_date", 1, 0),
        ("outside_window", 1, 1),
        ("incomplete", 4, 2),
        ("placeholder", 1, 1),
        ("zero_units", 1, 1),
        ("kept", 2, 2),
    )


def test_forward_fills_clients_across_all_null_partitions():
    input_clients = [None, 5, *[None] * 30, 7, None]
    expected_clients = [None, *[5] * 31, 7, 7]
    raw_tickets = [
        ticket(seq * 10, client=client) for seq, client in enumerate(input_clients)
    ]
    expected = [
        (seq * 10, new, new != old)
        for seq, (old, new) in enumerate(zip(input_clients, expected_clients))
    ]
    filled_df = cleaning.fill_missing_clients(
        tickets(*reversed(raw_tickets), *raw_tickets)
    )
    assert rows(filled_df, "seq", "client", "filled") == to_multiset(*expected * 2)


def test_clients_with_colliding_hashes_get_distinct_indexes():
    raw_df = tickets(*(ticket(1, client=client) for client in (2**32, 1, 1, None, 2)))
    assert rows(build_client_list(raw_df)) == to_multiset(
        (1, 1, 2, 0), (2, 2, 1, 1), (2**32, 1, 2, 2)
    )


def test_client_lookup_does_not_match_partial_or_hashed_card_numbers():
    requested_df = clients(77000000001, 77000000001, 7700, -309411312, None)
    assert rows(
        check_clients_exist(requested_df, tickets(ticket(1, client=77000000001)))
    ) == to_multiset((77000000001, True), (7700, False), (-309411312, False))
