"""Sales statistics per product, mall and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    grouping_id,
    lit,
    trunc,
    try_divide,
    when,
)

from tillroll.functions.dates import DayWindow
from tillroll.functions.money import MONEY_TYPE, sum_money, coalesce_to_zero, share_pct
from tillroll.operators.catalog import (
    assign_item_ids,
    avg_price_from_partials,
    price_partial_aggs,
)
from tillroll.operators.cleaning import trailing_window
from tillroll.operators.lines import build_purchase_lines
from tillroll.operators.ordering import add_running_totals
from tillroll.operators.ranking import with_dense_rank
from tillroll.workspace import checkpoint

# A product gets the first band whose percentage exceeds the income share of all products above it.
INCOME_BANDS = {"A": 80, "B": 95}
DEFAULT_INCOME_BAND = "C"


def item_sales(encoded_items: DataFrame) -> DataFrame:
    """Sum ``units`` and ``income`` per product id, net of returns."""
    return encoded_items.groupBy("item_id").agg(
        F.sum("units").alias("units"), sum_money("amount").alias("income")
    )


def compute_item_popularity(counts: DataFrame) -> DataFrame:
    """Compute ``times_purchased`` per product id, counting tickets rather than distinct clients."""
    return counts.groupBy("item_id").agg(F.sum("purchases").alias("times_purchased"))


def join_item_stats(
    catalog: DataFrame, encoded_items: DataFrame, counts: DataFrame
) -> DataFrame:
    """Join the catalog with each product's sales and popularity from the derived tables."""
    return catalog.join(item_sales(encoded_items), "item_id").join(
        compute_item_popularity(counts), "item_id"
    )


def compute_product_totals(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``avg_price``, ``units``, ``income`` and ``times_purchased`` per group and product.

    Lines are pre-aggregated per ticket, which avoids skew from best sellers and leaves one row to
    count for each ticket.
    """
    per_ticket = lines.groupBy(*group_cols, "name", "client", "ticket_id").agg(
        F.sum("units").alias("units"),
        F.sum("amount").alias("income"),
        *price_partial_aggs()
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("units", "income", "price_sum", "line_count")
    ]
    return (
        per_ticket.groupBy(*group_cols, "name")
        .agg(*sums, count("*").alias("times_purchased"))
        .select(
            *group_cols,
            "name",
            avg_price_from_partials(),
            "units",
            "income",
            "times_purchased"
        )
    )


def compute_ranking_totals(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute and checkpoint product totals for rankings, which read them several times."""
    return checkpoint(compute_product_totals(lines, group_cols).drop("avg_price"))


def item_stats(lines: DataFrame) -> DataFrame:
    """Compute each product's id and totals in a single pass over the lines."""
    return assign_item_ids(compute_product_totals(lines))


def compute_daily_product_totals(lines: DataFrame) -> DataFrame:
    """Compute daily ``line_count``, ``units`` and ``income`` per product, additive across days."""
    return lines.groupBy("purchase_date", "name").agg(
        count("*").alias("line_count"),
        F.sum("units").alias("units"),
        sum_money("amount").alias("income"),
    )


def compute_product_income(lines: DataFrame) -> DataFrame:
    """Sum ``income`` per product, net of returns."""
    return lines.groupBy("name").agg(sum_money("amount").alias("income"))


def total_income(stats: DataFrame) -> DataFrame:
    """Return a single row with the total income of all products, or zero for empty input."""
    return stats.agg(coalesce_to_zero(F.sum("income")).alias("total_income"))


def with_income_share(stats: DataFrame) -> DataFrame:
    """Add ``total_income`` and each product's ``share_pct`` of it. ``stats`` is read twice."""
    return stats.withColumn("total_income", total_income(stats).scalar()).withColumn(
        "share_pct", share_pct(col("income"), col("total_income"))
    )


def compute_income_concentration(lines: DataFrame) -> DataFrame:
    """Rank all products by descending income, with cumulative shares and an ABC band.

    Only positive incomes accumulate, so the running share is non-decreasing and ends at one.
    """
    income = col("income")
    running_income = col("running_income")
    total = col("_whole")
    positive_income = greatest(income, lit(0).cast(MONEY_TYPE))
    ranked = add_running_totals(
        compute_product_income(lines),
        [income.desc(), "name"],
        place=lit(1),
        running_income=positive_income,
    )
    bands = (
        when(
            (income > 0) & ((running_income - income) * 100 < total * threshold_pct),
            band,
        )
        for band, threshold_pct in INCOME_BANDS.items()
    )
    return ranked.withColumn(
        "_whole", ranked.agg(F.sum(positive_income)).scalar()
    ).select(
        "name",
        "place",
        "income",
        "running_income",
        try_divide(running_income.cast("double"), total.cast("double")).alias(
            "running_share"
        ),
        coalesce(*bands, lit(DEFAULT_INCOME_BAND)).alias("band"),
    )


def compute_rank_changes(tickets: DataFrame, window: DayWindow) -> DataFrame:
    """Compare each product's income and dense rank between ``window`` and the previous window."""
    combined_window = DayWindow(window.previous().start, window.end)
    in_current_window = window.contains(col("purchase_date"))
    incomes = checkpoint(
        build_purchase_lines(trailing_window(tickets, combined_window))
        .groupBy("name")
        .agg(
            sum_money(when(~in_current_window, col("amount"))).alias("old_income"),
            sum_money(when(in_current_window, col("amount"))).alias("new_income"),
        )
    )
    old_ranks = with_dense_rank(incomes.drop("new_income"), "old_income", "old_rank")
    new_ranks = with_dense_rank(incomes.drop("old_income"), "new_income", "new_rank")
    return old_ranks.join(new_ranks, "name").select(
        "name",
        "old_income",
        "new_income",
        "old_rank",
        "new_rank",
        (
            coalesce_to_zero(col("new_income")) - coalesce_to_zero(col("old_income"))
        ).alias("income_change"),
        (col("old_rank") - col("new_rank")).alias("rank_gain"),
    )


def compute_mall_month_totals(lines: DataFrame) -> DataFrame:
    """Total units, income, tickets and clients by mall and month, with subtotals and a grand total.

    Exact distinct counts come from aggregating in stages, first by ticket and then by client. Only
    ticket totals, not lines, are replicated across the four grouping sets.
    """
    sums = [F.sum("units").alias("units"), F.sum("amount").alias("amount")]
    ticket_key = ["client", "ticket_id"]
    dimensions = ["mall", "month_start"]
    grain = get(lit(["mall_month", "mall", "month", "all"]), grouping_id().cast("int"))
    grouping_sets = [
        [*ticket_key, *cols] for cols in (dimensions, ["mall"], ["month_start"], [])
    ]
    return (
        lines.groupBy(
            *ticket_key, "mall", trunc("purchase_date", "month").alias("month_start")
        )
        .agg(*sums)
        .groupingSets(grouping_sets, *ticket_key, *dimensions)
        .agg(grain.alias("grain"), *sums)
        .groupBy("grain", *dimensions, "client")
        .agg(*sums, count("*").alias("ticket_count"))
        .groupBy("grain", *dimensions)
        .agg(
            F.sum("units").alias("units"),
            sum_money("amount").alias("income"),
            F.sum("ticket_count").alias("ticket_count"),
            count("*").alias("client_count"),
        )
    )
