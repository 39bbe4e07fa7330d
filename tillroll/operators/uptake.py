"""Last-touch attribution: each purchase is credited to the latest preceding recommendation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    last,
    struct,
    unix_date,
    unix_seconds,
)

from tillroll.functions.money import sum_money, coalesce_to_zero
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import stage

UPTAKE_DAYS = 30

_SECONDS_PER_DAY = 86_400


def compute_recommendation_uptake(
    served: DataFrame, lines: DataFrame, window_days: int = UPTAKE_DAYS
) -> DataFrame:
    """Compute the tickets, units and income attributed to each served recommendation.

    ``served`` has a request's ``request_id``, ``requested_at`` and ``client`` with each ``rank``,
    ``item_id`` and ``name``. ``lines`` must hold one version of each ticket. A purchase counts if
    it is dated 1 to ``window_days`` days after the UTC day of the request.

    Only lines whose product was recommended to their client are aggregated. Both sides are reduced
    to daily grain before sorting, so the size of each client and product partition is bounded by
    the number of days, regardless of request or purchase volume.
    """
    request_day = floor(unix_seconds("requested_at") / _SECONDS_PER_DAY).alias("day")
    recommendation = struct(
        "requested_at", "request_id", (-col("rank")).alias("edge"), request_day
    )
    daily_recs = served.groupBy("client", "name", request_day).agg(
        F.max(recommendation).alias("offer")
    )
    daily_recs = stage(daily_recs, "offers")
    daily_purchases = (
        null_safe_join(
            lines.filter("units > 0"), daily_recs, ["client", "name"], "left_semi"
        )
        .groupBy("client", "name", unix_date("purchase_date").alias("day"))
        .agg(
            count_distinct("ticket_id").alias("tickets"),
            F.sum("units").alias("units"),
            sum_money("amount").alias("income"),
        )
    )
    # Sort purchases first within a day so they are not attributed to a same-day recommendation.
    event_window = Window.partitionBy("client", "name").orderBy(
        "day", col("offer").isNotNull()
    )
    days_to_purchase = col("day") - col("offer.day")
    attributed = (
        daily_purchases.unionByName(daily_recs, allowMissingColumns=True)
        .withColumn("offer", last("offer", ignorenulls=True).over(event_window))
        .filter(col("tickets").isNotNull() & (days_to_purchase <= window_days))
        .groupBy("offer.request_id", (-col("offer.edge")).alias("rank"))
        .agg(
            F.sum("tickets").alias("ticket_count"),
            F.sum("units").alias("units"),
            sum_money("income").alias("income"),
            F.min(days_to_purchase).alias("days_to_purchase"),
        )
    )
    return (
        served.select("request_id", "rank", "item_id", "name")
        .join(attributed, ["request_id", "rank"], "left")
        .fillna({"ticket_count": 0, "units": 0})
        .withColumn("income", coalesce_to_zero(col("income")))
    )
