"""Queries on the product catalog, interaction matrix, sales statistics and prices."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import catalog, name_variants, prices, sales
from tillroll.operators import interactions as matrix
from tillroll.operators.lines import drop_zero_units
from tillroll.plans.exports import export_tables
from tillroll.queries.inputs import Inputs
from tillroll.sources.flat_text import parse_interactions
from tillroll.workspace import checkpoint, new_temp_path, save


def average_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unweighted mean unit price of each product in the reporting window."""
    return catalog.compute_average_price(Inputs(spark, folder).report_lines())


def assign_item_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive ids to the products in the reporting window."""
    return catalog.assign_item_ids(
        Inputs(spark, folder).report_lines().select("name").distinct()
    )


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the catalog of ids and average prices, and export it as text with and without prices."""
    priced_catalog = catalog.build_product_catalog(Inputs(spark, folder).lines())
    tables = {
        "priced_catalog": priced_catalog,
        "catalog": priced_catalog.drop("avg_price"),
    }
    export_tables(tables, new_temp_path(spark, "catalog"))
    return priced_catalog


def catalog_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 products with the lowest ids in the reporting window's catalog."""
    return catalog.catalog_preview(assign_item_ids(spark, folder))


def ticket_items(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units and amount by ticket and product."""
    return matrix.ticket_items(Inputs(spark, folder).lines())


def encode_items(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the purchase history by ticket and product, and map names to saved catalog ids."""
    inputs = Inputs(spark, folder)
    return matrix.encode_items(matrix.ticket_items(inputs.history()), inputs.catalog())


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count historical tickets by client and saved catalog id."""
    return matrix.interactions(encode_items(spark, folder))


def client_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training matrix from the raw tickets and export it as a count file."""
    _, counts = matrix.build_catalog_and_counts(Inputs(spark, folder).lines())
    counts = checkpoint(counts)
    export_tables({"counts": counts}, new_temp_path(spark, "counts"))
    return counts


def id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum client and product ids in the saved counts."""
    return matrix.id_ranges(Inputs(spark, folder).counts())


def model_input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the count file's size, id ranges and data quality, and write a catalog preview."""
    inputs = Inputs(spark, folder)
    save(
        catalog.catalog_preview(inputs.catalog()),
        new_temp_path(spark, "catalog-preview"),
    )
    parsed = parse_interactions(inputs.table("interaction_text"))
    return matrix.profile_interactions(parsed, inputs.catalog())


def item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate historical units and income by saved catalog id."""
    return sales.item_sales(encode_items(spark, folder))


def item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's total purchases from the saved counts."""
    return sales.compute_item_popularity(Inputs(spark, folder).counts())


def item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored product's id, average price, units, income, popularity and income share."""
    return sales.with_income_share(
        sales.item_stats(drop_zero_units(Inputs(spark, folder).history()))
    )


def total_income(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total income across all products in the reporting window."""
    return sales.total_income(
        sales.compute_product_income(Inputs(spark, folder).report_lines())
    )


def income_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's share of income in the reporting window."""
    product_income = sales.compute_product_income(Inputs(spark, folder).report_lines())
    return sales.with_income_share(checkpoint(product_income))


def mall_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units, income, tickets and clients by mall and month, with sub- and grand totals."""
    return sales.compute_mall_month_totals(Inputs(spark, folder).history())


def price_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Build each product's price history as periods of constant price."""
    return prices.build_price_periods(Inputs(spark, folder).history())


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines priced far from their product's median, which are likely data entry errors."""
    return prices.find_price_outliers(Inputs(spark, folder).history())


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate names that likely split one product's statistics."""
    return name_variants.find_name_variants(Inputs(spark, folder).history())
