"""Market basket analysis and co-purchase queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, co_purchase
from tillroll.queries.inputs import Inputs
from tillroll.workspace import stage


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least five baskets, with confidence and lift."""
    return baskets.bought_together(Inputs(spark, folder).history())


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of any size across baskets."""
    return baskets.frequent_product_sets(Inputs(spark, folder).history())


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into connected components over strong co-purchase links."""
    return baskets.product_families(Inputs(spark, folder).history())


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.product_centrality(Inputs(spark, folder).history())


def similar_products_by_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each product's five most similar products by buyer overlap."""
    return co_purchase.find_similar_products(
        stage(Inputs(spark, folder).counts(), "counts")
    )


def co_purchase_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five products each client has not yet bought, based on co-purchases."""
    return co_purchase.recommend_by_co_purchase(
        stage(Inputs(spark, folder).counts(), "counts")
    )
