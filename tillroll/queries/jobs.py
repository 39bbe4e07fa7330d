"""End-to-end batch jobs that load files or ticket batches into stored tables."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.plans import dump_jobs, imports, incremental, model_jobs
from tillroll.queries.inputs import REPORT_DAYS, REPORT_END, Inputs
from tillroll.session import run_concurrently
from tillroll.sources.flat_text import read_lines
from tillroll.workspace import new_temp_path

# Arrival-time boundaries between incremental loads of the daily totals.
LOAD_BOUNDARIES = [
    None,
    *(dt.datetime(2016, month, 1, tzinfo=dt.UTC) for month in (4, 7, 10)),
    None,
]

# Maps derived table names to the names used by flat-file consumers, where they differ.
FILE_NAMES = {
    "interactions": "counts",
    "item_stats": "statistics",
    "item_sales": "sales",
    "catalog": "priced_catalog",
    "item_names": "catalog",
}


def dump_to_clean_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dump's cleaned tickets in the reporting window as valid JSON and read them back."""
    source = Inputs(spark, folder).dump_files()
    output = new_temp_path(spark, "clean-json")
    return dump_jobs.dump_to_clean_json(spark, source, output, REPORT_END, REPORT_DAYS)


def preprocess_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Write all tables derived from the dump and return the product statistics."""
    source = Inputs(spark, folder).dump_files()
    output = new_temp_path(spark, "derived")
    return dump_jobs.preprocess_dump(
        spark, source, output, REPORT_END, REPORT_DAYS
    ).item_stats


def dump_to_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline to get three rankings and five recommendations per requesting client."""
    inputs = Inputs(spark, folder)
    output = new_temp_path(spark, "run")
    result = dump_jobs.dump_to_recommendations(
        spark, inputs.dump_files(), output, REPORT_END, REPORT_DAYS, inputs.requests()
    )
    return result.overview()


def export_derived_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export derived tables, fit a model on the files, and return each ``line`` and its ``file``."""
    source = Inputs(spark, folder).dump_files()
    output = new_temp_path(spark, "run")
    tables = dump_jobs.preprocess_dump(spark, source, output, REPORT_END, REPORT_DAYS)
    dump_jobs.suggest_through_text(tables, tables.clients, output)

    def read_exported_table(table_name: str) -> DataFrame:
        lines = read_lines(spark, f"{output}/text/{table_name}")
        return lines.withColumn("file", lit(FILE_NAMES.get(table_name, table_name)))

    return reduce(DataFrame.union, map(read_exported_table, tables.for_text()))


def dump_with_filled_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the large dump's product statistics after forward-filling missing clients."""
    source = Inputs(spark, folder).long_dump()
    return dump_jobs.filled_item_stats(spark, source, new_temp_path(spark, "filled"))


def recommend_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Train from the count and catalog files; recommend five named products per requesting client."""
    inputs = Inputs(spark, folder)
    output = new_temp_path(spark, "run")
    counts_folder, catalog_folder = run_concurrently(
        spark, inputs.count_files, inputs.catalog_files
    )
    requests = inputs.requests()
    return model_jobs.recommend_from_files(
        spark, counts_folder, catalog_folder, requests, output, crlf=False
    )


def upsert_purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new, resent, revised and voided tickets, and return the updated purchase history."""
    inputs = Inputs(spark, folder)
    history = incremental.PurchaseHistory(spark, new_temp_path(spark, "history"))
    history.create(inputs.history())
    history.merge(inputs.tickets())
    return history.read()


def upsert_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh prices in the saved catalog and insert new products with the next available ids."""
    inputs = Inputs(spark, folder)
    output = new_temp_path(spark, "catalog")
    catalog = incremental.StoredCatalog(spark, output)
    catalog.create(imports.load_catalog(spark, inputs.catalog_files(), output))
    catalog.merge(1, inputs.tickets())
    return catalog.read()


def merge_interaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new tickets into the saved counts and export the result as the next count file."""
    inputs = Inputs(spark, folder)
    output = new_temp_path(spark, "counts")
    saved_counts, catalog = run_concurrently(
        spark,
        lambda: imports.load_counts(spark, inputs.count_files(), output, crlf=False),
        lambda: imports.load_catalog(spark, inputs.catalog_files(), output),
    )
    counts = incremental.StoredCounts(spark, output)
    counts.create(saved_counts)
    counts.merge(1, inputs.tickets(), catalog)
    counts.export()
    return counts.read()


def refresh_daily_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Load daily product totals in four runs, applying late-arriving tickets to earlier dates."""
    totals = incremental.DailyTotals(spark, new_temp_path(spark, "daily-totals"))
    totals.refresh(Inputs(spark, folder).tickets(), LOAD_BOUNDARIES)
    return totals.read()
