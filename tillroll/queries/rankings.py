"""Product rankings for a single window, per mall and across multiple windows."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import DayWindow
from tillroll.operators import sales, windows
from tillroll.operators.cleaning import filter_valid_dates
from tillroll.operators.lines import build_purchase_lines
from tillroll.operators.ranking import build_product_rankings
from tillroll.operators.requests import requested_windows
from tillroll.plans.exports import report_window
from tillroll.queries.inputs import REPORT_DAYS, REPORT_END, Inputs
from tillroll.workspace import new_temp_path, stage

ROLLING_DAYS = 28
MOVERS_WINDOW = DayWindow.ending(REPORT_END, 90)


def _rank_by_section(spark: SparkSession, folder: str, section: str) -> DataFrame:
    totals = sales.compute_ranking_totals(Inputs(spark, folder).report_lines())
    return build_product_rankings(totals, sections=[section]).drop("section")


def top_by_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the window's products in the top five dense ranks by ticket count, including ties."""
    return _rank_by_section(spark, folder, "popularity")


def top_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the window's products in the top five dense ranks by units, including ties."""
    return _rank_by_section(spark, folder, "units")


def top_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return the window's products in the top five dense ranks by income, including ties."""
    return _rank_by_section(spark, folder, "income")


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the reporting window's three rankings and grand total, and export them as text."""
    tickets = Inputs(spark, folder).tickets()
    output = new_temp_path(spark, "report")
    return report_window(tickets, output, REPORT_END, REPORT_DAYS)


def top_products_by_mall(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by popularity, units and income within each mall."""
    totals = sales.compute_ranking_totals(Inputs(spark, folder).lines(), ["mall"])
    return build_product_rankings(totals, ["mall"]).drop("income")


def request_window_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by popularity, units and income for each distinct requested window."""
    inputs = Inputs(spark, folder)
    daily_totals = windows.daily_ticket_totals(
        build_purchase_lines(filter_valid_dates(inputs.tickets()))
    )
    date_windows = requested_windows(inputs.requests())
    return windows.window_rankings(stage(daily_totals, "daily"), date_windows).drop(
        "income"
    )


def rolling_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by trailing 28-day income for each trading day in the purchase history."""
    daily_totals = stage(
        sales.compute_daily_product_totals(Inputs(spark, folder).history()), "daily"
    )
    date_windows = windows.trailing_windows(daily_totals, ROLLING_DAYS)
    rankings = windows.window_rankings(daily_totals, date_windows, sections=["income"])
    return rankings.select("end_date", "name", "rank", "income", "share_pct")


def ranking_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's change in income and rank between two consecutive 90-day windows."""
    return sales.compute_rank_changes(Inputs(spark, folder).tickets(), MOVERS_WINDOW)


def income_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by income, with cumulative shares and an ABC classification."""
    return sales.compute_income_concentration(Inputs(spark, folder).history())
