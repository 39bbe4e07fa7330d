"""Queries on client identifiers, requests and purchase behavior."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import clients, loyalty, requests
from tillroll.operators.cleaning import (
    drop_anonymous_tickets,
    trailing_window,
    add_purchase_date,
)
from tillroll.operators.lines import flatten_items
from tillroll.queries.inputs import REPORT_WINDOW, Inputs


def client_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Return the client and its 32-bit hash for each non-anonymous ticket."""
    tickets = drop_anonymous_tickets(Inputs(spark, folder).tickets())
    return clients.with_client_hash(tickets.select("seq", "client"))


def distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct clients in the reporting window, with their hashes."""
    return clients.get_hashed_clients(
        trailing_window(Inputs(spark, folder).tickets(), REPORT_WINDOW)
    )


def client_list(spark: SparkSession, folder: str) -> DataFrame:
    """List all clients with their hash, hash collisions and an index that disambiguates them."""
    return clients.build_client_list(Inputs(spark, folder).tickets())


def client_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each requesting client has a ticket in the reporting window."""
    inputs = Inputs(spark, folder)
    tickets = trailing_window(inputs.tickets(), REPORT_WINDOW)
    return clients.check_clients_exist(inputs.requests(), tickets)


def client_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw tickets of the requesting clients, exploded into one row per item."""
    inputs = Inputs(spark, folder)
    tickets = add_purchase_date(
        clients.filter_by_clients(inputs.tickets(), inputs.requests())
    )
    columns = ["client", "seq", "ticket_id", "purchase_date", "mall", "items"]
    return flatten_items(tickets.select(*columns), keep_empty=True)


def check_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each request and count its client's tickets in the requested window."""
    inputs = Inputs(spark, folder)
    return requests.check_requests(inputs.requests(), inputs.tickets())


def client_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each client from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return loyalty.compute_rfm_scores(Inputs(spark, folder).history())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly cohort retention across the purchase history and new tickets."""
    inputs = Inputs(spark, folder)
    columns = ["client", "purchase_date"]
    new_purchases = add_purchase_date(inputs.tickets()).select(*columns)
    return loyalty.compute_cohort_retention(
        inputs.history().select(*columns).union(new_purchases)
    )


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's repeat buyer count and the days between purchases."""
    return loyalty.compute_repurchase_intervals(Inputs(spark, folder).history())


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to the client's most recent prior purchase of that product, if any."""
    return loyalty.match_returns(Inputs(spark, folder).history())
