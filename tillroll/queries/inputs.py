"""Input tables and fixed parameters shared by the queries."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import DayWindow
from tillroll.models.factors import FactorModel
from tillroll.operators.catalog import deduplicate_catalog_entries
from tillroll.operators.cleaning import trailing_window
from tillroll.operators.interactions import aggregate_parsed_counts
from tillroll.operators.lines import build_purchase_lines
from tillroll.plans.dump_jobs import DumpSource
from tillroll.schemas import ITEM_FIELDS
from tillroll.sources.archive import restore_files, restore_lines
from tillroll.sources.flat_text import parse_interactions, parse_item_names
from tillroll.sources.tables import load_table

# The reporting window, and the start dates of the model holdout and demand forecast periods.
REPORT_END, REPORT_DAYS = "2016-11-30", 300
REPORT_WINDOW = DayWindow.ending(REPORT_END, REPORT_DAYS)
HOLDOUT_START = dt.date(2015, 11, 1)
FORECAST_START = dt.date(2015, 11, 30)


@dataclass(frozen=True)
class Inputs:
    """Loads the input tables in a folder in the forms that operators and jobs expect."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Load an input table by name, without transformations."""
        return load_table(self.spark, self.folder, name)

    def tickets(self) -> DataFrame:
        """Load the raw tickets."""
        return self.table("tickets")

    def history(self) -> DataFrame:
        """Load the purchase lines stored by previous runs."""
        return self.table("purchase_history")

    def requests(self) -> DataFrame:
        """Load the parameters of the requested runs."""
        return self.table("run_requests")

    def lines(self) -> DataFrame:
        """Build purchase lines from all raw tickets, with no date filter."""
        return build_purchase_lines(self.tickets())

    def report_lines(self) -> DataFrame:
        """Build purchase lines from the tickets in the reporting window."""
        return build_purchase_lines(trailing_window(self.tickets(), REPORT_WINDOW))

    def counts(self) -> DataFrame:
        """Load the interaction matrix from the saved count file."""
        return aggregate_parsed_counts(
            parse_interactions(self.table("interaction_text"))
        )

    def catalog(self) -> DataFrame:
        """Load deduplicated ids and names from the saved catalog file."""
        return deduplicate_catalog_entries(
            parse_item_names(self.table("item_name_text")), order="line_no"
        )

    def model(self) -> FactorModel:
        """Load the saved factor model."""
        return FactorModel.from_tables(
            self.table("client_factors"), self.table("product_factors")
        )

    def dump_files(self) -> DumpSource:
        """Restore the archived dump to files."""
        return DumpSource(restore_files(self.table("ticket_dump")), ITEM_FIELDS)

    def long_dump(self) -> DumpSource:
        """Restore the large dump, whose item schema is unknown, as consecutive part files."""
        chunks = self.table("long_dump").toDF("line_no", "line")
        return DumpSource(restore_lines(chunks), in_parts=True)

    def count_files(self) -> str:
        """Restore the saved count file as text and return its folder. Any CR is line content."""
        return restore_lines(self.table("interaction_text"), in_order=False)

    def catalog_files(self) -> str:
        """Restore the saved catalog file as text and return its folder."""
        return restore_lines(self.table("item_name_text"))
