"""Scoring and recommendation queries that use the saved model."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import scoring
from tillroll.operators import catalog, fallback, ranking, uptake
from tillroll.operators.cleaning import filter_valid_dates, with_narrow_items
from tillroll.operators.joins import join_lookup
from tillroll.operators.lines import build_purchase_lines
from tillroll.operators.versions import get_latest_versions
from tillroll.queries.inputs import Inputs
from tillroll.workspace import new_temp_path, save

AUDIENCE_SIZE = 20


def score_products(spark: SparkSession, folder: str) -> DataFrame:
    """Score every product for each requesting client."""
    inputs = Inputs(spark, folder)
    return scoring.score_products(inputs.model().for_clients(inputs.requests()))


def top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's top five products, using saved purchase counts as scores."""
    scores = Inputs(spark, folder).counts().withColumnRenamed("purchases", "score")
    return ranking.get_top_k_scores(scores)


def name_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Add names from the saved catalog to each client's top five products."""
    return catalog.add_product_names(
        top_scores(spark, folder), Inputs(spark, folder).catalog()
    )


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requesting client's five top-scoring products among those in the catalog."""
    inputs = Inputs(spark, folder)
    return scoring.recommend(
        inputs.model().for_clients(inputs.requests()), inputs.catalog()
    )


def recommend_all_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Select every client's five top-scoring products and save those with a catalog name."""
    inputs = Inputs(spark, folder)
    recommendations = catalog.add_product_names(
        scoring.top_products_per_client(inputs.model()), inputs.catalog()
    )
    return save(recommendations, new_temp_path(spark, "suggestions"))


def recommend_unbought(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five top-scoring products that each client has not purchased."""
    inputs = Inputs(spark, folder)
    return scoring.top_products_per_client(inputs.model(), bought=inputs.counts())


def product_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's 20 top-scoring clients among those who have not purchased it."""
    inputs = Inputs(spark, folder)
    return scoring.top_clients_per_product(
        inputs.model(), AUDIENCE_SIZE, bought=inputs.counts()
    )


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return five recommendations per requesting client, each with its top supporting purchase."""
    inputs = Inputs(spark, folder)
    model = inputs.model().for_clients(inputs.requests())
    return scoring.explain_recommendations(model, inputs.counts())


def saved_model_percentile_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentile rank of purchased products in each client's scored list."""
    inputs = Inputs(spark, folder)
    return scoring.compute_percentile_ranks(inputs.model(), inputs.counts())


def popular_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend to cold-start clients the most popular products at their usual mall."""
    inputs = Inputs(spark, folder)
    return fallback.recommend_popular_products(
        inputs.lines(), inputs.table("client_factors")
    )


def suggestion_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales for each served recommendation in the 30 days after its request."""
    inputs = Inputs(spark, folder)
    served = join_lookup(inputs.requests(), recommend(spark, folder), "client")
    tickets = get_latest_versions(with_narrow_items(inputs.tickets()))
    return uptake.compute_recommendation_uptake(
        served, build_purchase_lines(filter_valid_dates(tickets))
    )
