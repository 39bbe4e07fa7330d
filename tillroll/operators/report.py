"""The sales report: three product rankings and the grand total, as numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    format_string,
    lit,
    translate,
    when,
)

from tillroll.operators.ordering import add_row_numbers
from tillroll.operators.ranking import DEFAULT_TOP_K, build_product_rankings
from tillroll.operators.sales import total_income

REPORT_ORDER = ["popularity", "units", "total", "income"]


def sales_report(totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Build report rows with a 1-based ``line_no``. Pass stored or checkpointed product totals."""
    grand_total = total_income(totals).select(
        lit("total").alias("section"),
        col("total_income").alias("metric"),
        col("total_income").alias("income"),
    )
    report = build_product_rankings(totals, k=k).unionByName(
        grand_total, allowMissingColumns=True
    )
    order = [array_position(lit(REPORT_ORDER), col("section")), "rank", "name"]
    return add_row_numbers(report, order, "line_no").select(
        "line_no", "section", "rank", "name", "metric", "income", "share_pct"
    )


def render_report(report: DataFrame) -> DataFrame:
    """Format each row as a text ``line`` with its ``section``, ordered by ``line_no``."""
    section = col("section")
    name = translate("name", "\r\n", "  ")
    income = col("income").cast("string")
    share = coalesce(col("share_pct").cast("decimal(38,2)").cast("string"), lit("n/a"))
    count = col("metric").cast("bigint")
    line = (
        when(section == "total", income)
        .when(
            section == "income",
            format_string("%s  -  %s  (%s %%)", name, income, share),
        )
        .otherwise(
            format_string("%s  -  %d     %s  (%s %%)", name, count, income, share)
        )
    )
    return report.orderBy("line_no").select("section", line.alias("line"))
