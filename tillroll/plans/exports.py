"""Export results as plain-text reports and as flat files for downstream tools."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.functions.dates import DateLike, DayWindow
from tillroll.functions.money import MONEY_TYPE
from tillroll.operators.cleaning import trailing_window
from tillroll.operators.lines import build_purchase_lines
from tillroll.operators.ranking import DEFAULT_TOP_K, validate_top_k
from tillroll.operators.report import render_report, sales_report
from tillroll.operators.sales import compute_ranking_totals
from tillroll.schemas import LINE_COLUMNS, NARROW_LINE_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sources import flat_text
from tillroll.workspace import save, short_lived_stages

LINE_LAYOUTS = {"full": LINE_COLUMNS, "narrow": NARROW_LINE_COLUMNS}


def publish_sales_report(
    totals: DataFrame, output: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Write the sales report for ``totals`` as text and as a table, and return its rows.

    Concatenating the part files in ``<output>/sales_report`` in filename order gives the report.
    """
    report = sales_report(totals, k)
    text_writer = render_report(report).select("line").write.mode("overwrite")
    report_rows, _ = run_concurrently(
        totals.sparkSession,
        lambda: save(report, f"{output}/report_rows"),
        lambda: text_writer.text(f"{output}/sales_report"),
    )
    return report_rows


@short_lived_stages()
def report_window(
    tickets: DataFrame, output: str, end: DateLike, days: int, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Publish the top-``k`` sales report for the ``days`` days ending on ``end``."""
    window = DayWindow.ending(end, days)
    validate_top_k(k)
    totals = compute_ranking_totals(
        build_purchase_lines(trailing_window(tickets, window))
    )
    return publish_sales_report(totals, output, k)


def export_tables(tables: Mapping[str, DataFrame], output: str) -> None:
    """Write each table to ``<output>/<name>`` as headerless text, overwriting existing output.

    The delimiter is five spaces for tables with names or amounts, and one space for tables of ids
    and counts. Rows containing a line break are quarantined in ``<name>_refused``.
    """

    def export_table(name: str, table: DataFrame) -> None:
        if "avg_price" in table.columns:
            table = table.withColumn("avg_price", col("avg_price").cast(MONEY_TYPE))
        if {"name", "amount"}.isdisjoint(table.columns):
            flat_text.write_table(table, f"{output}/{name}", flat_text.NARROW_SEPARATOR)
        else:
            save(
                flat_text.write_table(table, f"{output}/{name}"),
                f"{output}/{name}_refused",
            )

    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark, *(partial(export_table, *entry) for entry in tables.items())
    )


def export_purchase_text(lines: DataFrame, output: str) -> DataFrame:
    """Write purchase lines in the full and narrow layouts, then read back ``layout`` and ``line``.

    Rows with a line break in any field are quarantined and excluded from both layouts, so the two
    always contain the same rows.
    """
    spark = lines.sparkSession
    has_line_break = flat_text.has_line_break(lines.select(*LINE_COLUMNS))

    def export_layout(layout: str) -> DataFrame:
        folder = f"{output}/{layout}"
        flat_text.write_table(
            lines.filter(~has_line_break).select(*LINE_LAYOUTS[layout]), folder
        )
        return flat_text.read_lines(spark, folder).select(
            lit(layout).alias("layout"), "line"
        )

    full_lines, narrow_lines, _ = run_concurrently(
        spark,
        *(partial(export_layout, layout) for layout in LINE_LAYOUTS),
        lambda: save(lines.filter(has_line_break), f"{output}/refused"),
    )
    return full_lines.union(narrow_lines)
