"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.neighbours import find_similar_clients
from tillroll.operators import sketches
from tillroll.queries.inputs import Inputs
from tillroll.workspace import stage


def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct clients and tickets per product."""
    return sketches.estimate_product_reach(Inputs(spark, folder).lines())


def approx_trailing_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct clients per mall over trailing windows, using stored daily sketches."""
    daily_sketches = sketches.build_daily_client_sketches(
        Inputs(spark, folder).history()
    )
    return sketches.estimate_trailing_clients(stage(daily_sketches, "client-sketches"))


def approx_basket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of ticket totals per mall."""
    return sketches.estimate_basket_quantiles(Inputs(spark, folder).history())


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter products by share of purchase lines, with estimated counts."""
    return sketches.find_heavy_hitters(Inputs(spark, folder).lines())


def approx_similar_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours for each client in the saved model."""
    return find_similar_clients(Inputs(spark, folder).model().clients)
