"""Client loyalty metrics: RFM scores, cohort retention, repurchase intervals and returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    datediff,
    first,
    lag,
    last,
    lit,
    months_between,
    posexplode,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tillroll.functions.money import MONEY_TYPE, sum_money
from tillroll.operators.histograms import lower_median, with_cumulative_count
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import add_running_totals
from tillroll.workspace import checkpoint

SCORE_LEVELS = 5


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Score every client from 1 to 5 on recency, frequency and spend.

    A score is one plus the number of full quintiles of clients that rank strictly lower, so tied
    values get the same score.
    """
    clients = checkpoint(
        lines.groupBy("client").agg(
            F.max("purchase_date").alias("last_day"),
            count_distinct("ticket_id").alias("ticket_count"),
            sum_money("amount").alias("spend"),
        )
    )
    measures = {
        "recency_score": unix_date("last_day").cast(MONEY_TYPE),
        "frequency_score": col("ticket_count").cast(MONEY_TYPE),
        "spend_score": col("spend"),
    }
    thresholds_by_measure = _compute_quintile_thresholds(
        clients, list(measures.values())
    )
    scores = (
        sum(
            ((value > threshold).cast("int") for threshold in thresholds), lit(1)
        ).alias(name)
        for (name, value), thresholds in zip(measures.items(), thresholds_by_measure)
    )
    recency = datediff(clients.agg(F.max("last_day")).scalar(), "last_day").cast(
        "bigint"
    )
    return clients.select(
        "client", recency.alias("recency_days"), "ticket_count", "spend", *scores
    )


def _compute_quintile_thresholds(
    clients: DataFrame, measures: list[Column]
) -> list[list]:
    """Return the four thresholds per measure that a client must exceed to score 2, 3, 4 and 5.

    The histograms of all measures are concatenated so their running totals take a single pass.
    """
    num_clients = clients.count()
    values = clients.select(posexplode(array(*measures)).alias("measure", "value"))
    histogram = add_running_totals(
        values.groupBy("measure", "value").count(),
        ["measure", "value"],
        reached=col("count"),
    )

    def get_threshold(measure: int, level: int) -> Column:
        cum_count = col("reached") - measure * num_clients
        meets_quintile = (col("measure") == measure) & (
            cum_count * SCORE_LEVELS >= level * num_clients
        )
        return F.min(when(meets_quintile, col("value")))

    thresholds = (
        array(*(get_threshold(measure, level) for level in range(1, SCORE_LEVELS)))
        for measure in range(len(measures))
    )
    return list(histogram.agg(*thresholds).first())


def compute_cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each client's first active month.

    ``activity`` has a ``client`` and a ``purchase_date`` for every activity event.
    """
    months = activity.select("client", trunc("purchase_date", "month").alias("month"))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        months.dropna()
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("client")))
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_clients"))
        .withColumn("cohort_size", first("active_clients").over(cohort_window))
        .withColumn("retention", col("active_clients") / col("cohort_size"))
    )


def compute_repurchase_intervals(lines: DataFrame) -> DataFrame:
    """Compute buyer counts, repeat buyer counts and days between purchases for each product."""
    purchase_dates = (
        lines.filter("units > 0").select("client", "name", "purchase_date").distinct()
    )
    history_window = Window.partitionBy("client", "name").orderBy("purchase_date")
    gaps = purchase_dates.select(
        "name",
        datediff("purchase_date", lag("purchase_date").over(history_window)).alias(
            "gap"
        ),
        row_number().over(history_window).alias("visit"),
    )
    histogram = gaps.groupBy("name", "gap").agg(
        F.count("*").alias("count"), count_if(col("visit") == 2).alias("second_visits")
    )
    gap, count = col("gap"), col("count")
    gap_count = F.sum(when(gap.isNotNull(), count).otherwise(0))
    return (
        with_cumulative_count(histogram, "name", "gap")
        .groupBy("name")
        .agg(
            F.sum(when(gap.isNull(), count)).alias("buyers"),
            F.sum("second_visits").alias("repeat_buyers"),
            gap_count.alias("gap_count"),
            try_divide(F.sum(gap * count), gap_count).alias("mean_gap"),
            lower_median("gap").cast("bigint").alias("median_gap"),
        )
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return to the client's latest purchase of that product on or before its date.

    Units are netted per ticket and day first. Ties between same-day purchases are broken by the
    highest ticket key. The as-of match runs on one row per client, product and day, so window
    partition size is bounded by the number of days, even for a shared card.
    """
    pair_keys = ["client", "name"]
    daily_keys = ["client", "name", "purchase_date"]
    returned_pairs = lines.filter("units < 0").select(*pair_keys).distinct()
    net_units = checkpoint(
        join_lookup(lines, returned_pairs, pair_keys, "left_semi")
        .groupBy(*daily_keys, "ticket_id")
        .agg(F.sum("units").alias("units"))
    )
    purchase = when(col("units") > 0, struct("purchase_date", "ticket_id", "units"))
    history_window = Window.partitionBy(*pair_keys).orderBy("purchase_date")
    matches = (
        net_units.groupBy(*daily_keys)
        .agg(F.max(purchase).alias("bought"), F.min("units").alias("lowest"))
        .withColumn("bought", last("bought", ignorenulls=True).over(history_window))
        .filter("lowest < 0")
    )
    days_between = datediff("purchase_date", "bought.purchase_date").cast("bigint")
    return (
        net_units.filter("units < 0")
        .join(matches, daily_keys)
        .select(
            "client",
            "ticket_id",
            "name",
            col("purchase_date").alias("return_date"),
            (-col("units")).alias("returned_units"),
            col("bought.ticket_id").alias("bought_ticket_id"),
            col("bought.units").alias("bought_units"),
            days_between.alias("days_between"),
        )
    )
