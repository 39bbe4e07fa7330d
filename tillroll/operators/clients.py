"""Build the client list and look up the clients requested for a run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillroll.functions.hashing import client_hash
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import add_row_numbers


def select_distinct_clients(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``client``."""
    return df.select("client").filter(col("client").isNotNull()).distinct()


def with_client_hash(df: DataFrame) -> DataFrame:
    """Add ``client_hash``, the 32-bit hash of the card number."""
    return df.withColumn("client_hash", client_hash(col("client")))


def get_hashed_clients(tickets: DataFrame) -> DataFrame:
    """Return each client and its hash, including clients whose tickets have no valid items."""
    return with_client_hash(select_distinct_clients(tickets))


def index_clients(df: DataFrame) -> DataFrame:
    """Assign distinct clients a consecutive, zero-based ``client_index`` in ascending order."""
    return add_row_numbers(
        select_distinct_clients(df), ["client"], "client_index", start=0
    )


def build_client_list(tickets: DataFrame) -> DataFrame:
    """Return each client with its hash, the number of clients sharing it, and a unique index."""
    clients = with_client_hash(index_clients(tickets))
    collisions = clients.groupBy("client_hash").count().filter(col("count") > 1)
    return clients.join(collisions, "client_hash", "left").select(
        "client",
        "client_hash",
        coalesce("count", lit(1)).alias("hash_clients"),
        "client_index",
    )


def filter_by_clients(df: DataFrame, clients: DataFrame) -> DataFrame:
    """Keep rows of ``df`` whose client is in ``clients``, matching on the exact card number."""
    return join_lookup(df, select_distinct_clients(clients), "client", "left_semi")


def unknown_clients(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Return the distinct clients in ``requests`` that are not in ``known``."""
    return select_distinct_clients(requests).join(
        select_distinct_clients(known), "client", "left_anti"
    )


def check_clients_exist(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the distinct clients in ``requests`` with a ``has_ticket`` flag."""
    known = select_distinct_clients(tickets).withColumn("has_ticket", lit(True))
    return (
        select_distinct_clients(requests)
        .join(known, "client", "left")
        .fillna({"has_ticket": False})
    )
