import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.building import day, line, lines
from tests.comparing import to_multiset, rows
from tillroll.operators import loyalty, prices, sales
from tillroll.operators.name_variants import find_name_variants
from tillroll.workspace import checkpoint

pytestmark = pytest.mark.usefixtures("several_partitions")


def test_average_price_weights_line_items_equally():
    history_df = lines(
        line("BREAD", 1, "1.00"),
        line("BREAD", 3, "2.40"),
        line("BREAD", 2, "2.40", client=2),
        line("X", 1, "2.00"),
        line("X", -1, "-2.00"),
    )
    assert rows(sales.item_stats(history_df)) == to_multiset(
        (100000, "BREAD", 1.0, 6, Decimal("5.80"), 2), (100001, "X", 2.0, 0, 0, 1)
    )


def test_abc_income_band_upper_bounds_are_inclusive():
    incomes = {"a": "80", "b": "15", "c": "5", "d": "0", "e": "-9"}
    result_df = sales.compute_income_concentration(
        lines(*(line(n, 1, v) for n, v in incomes.items()))
    )
    assert rows(result_df, "name", "place", "running_share", "band") == to_multiset(
        ("a", 1, 0.8, "A"),
        ("b", 2, 0.95, "B"),
        ("c", 3, 1.0, "C"),
        ("d", 4, 1.0, "C"),
        ("e", 5, 1.0, "C"),
    )


def test_null_mall_is_distinguished_from_subtotal():
    totals_df = sales.compute_mall_month_totals(
        lines(line("A", mall=None), line("A", on=31))
    )
    assert rows(
        totals_df, "grain", "mall", "month_start", "units", "ticket_count"
    ) == to_multiset(
        ("mall_month", None, day(0), 1, 1),
        ("mall_month", "1", day(31), 1, 1),
        ("mall", None, None, 1, 1),
        ("mall", "1", None, 1, 1),
        ("month", None, day(0), 1, 1),
        ("month", None, day(31), 1, 1),
        ("all", None, None, 2, 1),
    )


def reference_window_ranking(history_rows, end_date, window_days, k):
    tickets = defaultdict(set)
    units = defaultdict(int)
    income = defaultdict(Decimal)
    for client, ticket_id, name, quantity, amount, purchase_date, _ in history_rows:
        if 0 <= (end_date - purchase_date).days < window_days:
            tickets[name].add((client, ticket_id))
            units[name] += quantity
            income[name] += amount
    total_income = sum(income.values())
    popularity = {name: len(keys) for name, keys in tickets.items()}
    for section, metric in {
        "popularity": popularity,
        "units": units,
        "income": income,
    }.items():
        top_values = sorted(set(metric.values()), reverse=True)[:k]
        for name, value in metric.items():
            if value in top_values:
                share_pct = (100 * income[name] / total_income).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                yield end_date, window_days, section, name, top_values.index(
                    value
                ) + 1, value, float(share_pct)


def test_price_periods_use_most_frequent_daily_price():
    history_df = lines(
        *[line("A", 2, "2.00", on=0)] * 2,
        line("A", 1, "9.00", on=0),
        line("A", 1, "1.00", on=5),
        line("A", 1, "1.00", on=6),
        line("A", 1, "2.00", on=6),
        line("A", -1, "-7.00", on=7),
        line("A", 1, "1.00", on=9),
    )
    assert rows(prices.build_price_periods(history_df)) == to_multiset(
        ("A", day(0), day(5), 1, 2),
        ("A", day(6), day(8), 2, 1),
        ("A", day(9), None, 1, 1),
    )


def test_price_outlier_thresholds_are_exclusive():
    amounts = {
        "JUDGED": ["0.99", "1.00", "3.00", "3.00", "4.00", "9.00", "9.01", "9.01"],
        "RARE": ["1", "100"],
        "FREE": ["0", "0", "5"],
    }
    history_df = lines(
        *(line(name, 1, amount) for name in amounts for amount in amounts[name])
    )
    assert rows(
        prices.find_price_outliers(history_df), "price", "median_price"
    ) == to_multiset((Decimal("0.99"), 3), *[(Decimal("9.01"), 3)] * 2)


def test_name_variants_are_within_one_code_point_edit():
    long_name = "AB" * 900
    names = ["GREEN TEA", " green  tea", "GREN TEA", "GREEN TAE", "TEA X6", "TEA X8"]
    names += [
        "LEMONS 🍋",
        "LEMONS é",
        "LEMONS É",
        long_name,
        f"{long_name}A",
        "GREEN TEA",
    ]
    assert rows(find_name_variants(lines(*map(line, names)))) == to_multiset(
        (" green  tea", "GREEN TEA", 0, 1, 2),
        (" green  tea", "GREN TEA", 1, 1, 1),
        ("GREEN TEA", "GREN TEA", 1, 2, 1),
        ("LEMONS É", "LEMONS é", 1, 1, 1),
        ("LEMONS É", "LEMONS 🍋", 1, 1, 1),
        ("LEMONS é", "LEMONS 🍋", 1, 1, 1),
        (long_name, f"{long_name}A", 1, 1, 1),
    )


def test_rfm_scores_count_only_strictly_lower_ranked_clients():
    spend = [1, 1, 1, 1, 2, 3, 3, 8, 9, 10, -4]
    history_df = lines(
        *(line("A", 1, value, on=value, client=n) for n, value in enumerate(spend))
    )
    expected_scores = [
        1 + 5 * sum(other < value for other in spend) // len(spend) for value in spend
    ]
    result_df = loyalty.compute_rfm_scores(history_df)
    assert rows(result_df.drop("ticket_count", "spend")) == to_multiset(
        *(
            (n, 10 - spend[n], score, 1, score)
            for n, score in enumerate(expected_scores)
        )
    )


def test_repurchase_intervals_ignore_same_day_repeats_and_returns():
    purchase_days = {1: [0, 0, 2, 12], 2: [5, 6, 26], 3: [9]}
    history_rows = [
        line("A", on=offset, client=client)
        for client in purchase_days
        for offset in purchase_days[client]
    ]
    result_df = loyalty.compute_repurchase_intervals(
        lines(*history_rows, line("A", -1, on=3), line("B"))
    )
    assert rows(result_df) == to_multiset(
        ("A", 3, 2, 4, 8.25, 2), ("B", 1, 0, 0, None, None)
    )


def test_returns_match_latest_purchase_as_of_return_date():
    history_df = lines(
        line("A", -1, on=0, ticket_id="early"),
        line("A", 2, on=1, ticket_id="10"),
        line("A", 3, on=1, ticket_id="9"),
        line("A", -1, on=1, ticket_id="same day"),
        line("A", 1, on=2, ticket_id="nets out"),
        line("A", -1, on=2, ticket_id="nets out"),
        line("A", 1, on=3, ticket_id="other client", client=2),
        *[line("A", -1, on=4, ticket_id="later")] * 2,
    )
    assert rows(
        loyalty.match_returns(history_df).drop("client", "name", "return_date")
    ) == to_multiset(
        ("early", 1, None, None, None),
        ("same day", 1, "9", 3, 0),
        ("later", 2, "9", 3, 3),
    )
