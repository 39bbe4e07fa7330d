"""Predict which clients will shop again, so that offers can target those at risk of churn."""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tillroll.operators.ordering import add_running_totals
from tillroll.workspace import checkpoint

HORIZON_DAYS = 60
TRAINING_LAGS = (0, 20, 40, 60)

_LOOKBACKS = (30, 60, 120)
_FEATURES = [
    "log_recency",
    "log_overdue",
    "log_rate",
    *(f"log_visits_{n}" for n in _LOOKBACKS),
]


def get_visit_days(line_items: DataFrame) -> DataFrame:
    """Return the distinct purchase dates for each client."""
    return line_items.select("client", "purchase_date").distinct()


def build_visit_features(
    visits: DataFrame, as_of_dates: list[dt.date], horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build recency and frequency features and the ``returned`` label per client and as-of date.

    Clients with no earlier visit are excluded. Only the label uses data on or after the as-of date.
    """
    days_ago = datediff("as_of", "purchase_date")
    past_visit_age = when(days_ago > 0, days_ago)
    client_features = (
        visits.withColumn("as_of", explode(lit(as_of_dates)))
        .groupBy("client", "as_of")
        .agg(
            F.min(past_visit_age).cast("bigint").alias("recency_days"),
            (count(past_visit_age) / (F.max(past_visit_age) + _LOOKBACKS[0])).alias(
                "rate"
            ),
            *(
                log1p(count_if(past_visit_age <= n)).alias(f"log_visits_{n}")
                for n in _LOOKBACKS
            ),
            bool_or(days_ago.between(1 - horizon, 0)).alias("returned"),
        )
    )
    return client_features.filter(col("recency_days").isNotNull()).withColumns(
        {
            "log_recency": log1p("recency_days"),
            "log_overdue": log1p(col("recency_days") * col("rate")),
            "log_rate": log("rate"),
        }
    )


def fit_return_model(
    visits: DataFrame,
    as_of: dt.date,
    horizon: int = HORIZON_DAYS,
    lags: Sequence[int] = TRAINING_LAGS,
) -> PipelineModel:
    """Fit a logistic regression on historical snapshots whose label windows end before ``as_of``.

    Each client contributes at most one example per lag, taken ``horizon + lag`` days before
    ``as_of``. If the history is too short to produce any examples, the model always predicts 0.5.
    """
    snapshot_dates = [as_of - dt.timedelta(days=horizon + lag) for lag in lags]
    history = visits.filter(col("purchase_date") < as_of)
    examples = build_visit_features(history, snapshot_dates, horizon).withColumn(
        "label", col("returned").cast("double")
    )
    examples = checkpoint(examples)
    if examples.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0.5D AS even FROM __THIS__")]
        )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, probabilityCol="odds"
    )
    return Pipeline(stages=[assembler, regression]).fit(examples)


def predict_returns(
    model: PipelineModel, visits: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each existing client's ``probability`` of shopping within the horizon, and its label."""
    scored = model.transform(build_visit_features(visits, [as_of], horizon))
    probability = (
        vector_to_array("odds")[1] if "odds" in scored.columns else col("even")
    )
    return scored.select(
        "client", "recency_days", probability.alias("probability"), "returned"
    )


def area_under_roc(predictions: DataFrame, score: Column) -> DataFrame:
    """Return the ROC AUC of ``score`` against ``returned`` as a single row. Ties count as half."""
    counts_by_score = predictions.groupBy(score.alias("score")).agg(
        count_if("returned").alias("stayed"), count_if(~col("returned")).alias("gone")
    )
    negatives_below = col("gone_so_far") - col("gone") / 2
    num_pairs = F.sum("stayed").cast("double") * F.sum("gone")
    return add_running_totals(counts_by_score, ["score"], gone_so_far=col("gone")).agg(
        try_divide(F.sum(col("stayed") * negatives_below), num_pairs).alias(
            "area_under_roc"
        )
    )
