"""Cold-start recommendations for clients missing from the preference model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    desc,
    explode,
    lit,
)

from tillroll.operators.joins import null_safe_join
from tillroll.operators.ranking import DEFAULT_TOP_K, get_top_k_rows
from tillroll.workspace import stage


def get_most_visited_malls(lines: DataFrame) -> DataFrame:
    """Return each client's most visited mall by ticket count, breaking ties by ascending mall.

    The mall is null only if it is null on all of the client's tickets.
    """
    visits = lines.groupBy("client", "mall").agg(
        count_distinct("ticket_id").alias("tickets")
    )
    order_by = [col("mall").isNull(), desc("tickets"), "mall"]
    return get_top_k_rows(visits, ["client"], order_by, k=1).select("client", "mall")


def recommend_popular_products(
    lines: DataFrame, known_clients: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the ``k`` most purchased products to clients not in ``known_clients``.

    Popularity is measured at the client's most visited mall, or chain-wide if there is none.
    """
    new_clients = stage(
        get_most_visited_malls(lines).join(known_clients, "client", "left_anti"),
        "newcomers",
    )
    # Compute popularity only for the malls of cold-start clients. A null mall means chain-wide.
    scope = explode(array_distinct(array("mall", lit(None)))).alias("mall")
    scoped_lines = lines.select(scope, "name", "client", "ticket_id")
    popularity = (
        null_safe_join(
            scoped_lines,
            stage(new_clients.select("mall").distinct(), "malls"),
            ["mall"],
        )
        .groupBy("mall", "name")
        .agg(count_distinct("client", "ticket_id").alias("times_purchased"))
    )
    top_products = get_top_k_rows(
        popularity, ["mall"], [desc("times_purchased"), "name"], k
    )
    return null_safe_join(new_clients, top_products, ["mall"]).select(
        "client", "rank", "mall", "name", "times_purchased"
    )
