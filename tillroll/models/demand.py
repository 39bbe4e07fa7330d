"""Forecast weekly units per product with a single regression across all products."""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    when,
)

from tillroll.workspace import checkpoint

HORIZON_WEEKS = 4

# Lookback windows in weeks. A product's level is its mean weekly units over a window.
_LOOKBACKS = (1, 2, 4, 8, 16)
_BASELINE_COLUMN = "level_8"
_FEATURES = [
    f"{prefix}_{weeks}" for prefix in ("level", "drift") for weeks in _LOOKBACKS
]


def aggregate_weekly_units(lines: DataFrame, origin: dt.date) -> DataFrame:
    """Sum units sold per product and ``week``, where week 0 starts on ``origin``."""
    week = floor(datediff("purchase_date", lit(origin)) / 7).alias("week")
    return (
        lines.filter("units > 0")
        .groupBy("name", week)
        .agg(F.sum("units").alias("units"))
    )


def _build_examples(
    weekly_units: DataFrame, start_weeks: Column, horizon: int
) -> DataFrame:
    """Build features and ``actual_units`` per product, start week and forecast step (``ahead``).

    Only products sold before the start week are included. ``start_weeks`` is an array of the start
    weeks that each row of ``weekly_units`` contributes to.
    """
    offset = col("week") - col("start")

    def sum_units_between(first: int, last: int) -> Column:
        return F.sum(when(offset.between(first, last), col("units")).otherwise(0))

    levels = (
        weekly_units.withColumn("start", explode(start_weeks))
        .groupBy("name", "start")
        .agg(
            F.min(offset).alias("first_sale"),
            *((sum_units_between(-n, -1) / n).alias(f"level_{n}") for n in _LOOKBACKS),
            array(*(sum_units_between(step, step) for step in range(horizon))).alias(
                "outcomes"
            ),
        )
        .filter("first_sale < 0")
        .select("*", posexplode("outcomes").alias("ahead", "actual_units"))
    )
    # Interaction terms let the weight of each level vary with the forecast step.
    drift_features = {
        f"drift_{n}": col(f"level_{n}") * col("ahead") for n in _LOOKBACKS
    }
    return levels.withColumns(drift_features).drop("outcomes")


def fit_demand_model(
    weekly_units: DataFrame, horizon: int = HORIZON_WEEKS
) -> PipelineModel:
    """Fit a regression on the residuals from the eight-week mean, using all weeks before week 0.

    If the history is too short to yield training examples, the correction is zero and the forecast
    falls back to that mean. Examples are weighted inversely to their baseline so that a few best
    sellers do not dominate the fit.
    """
    baseline = col(_BASELINE_COLUMN)
    candidate_starts = sequence(
        col("week") - horizon + 1, col("week") + max(_LOOKBACKS)
    )
    # Lookback windows that begin before a product's first sale would be mistaken for growth.
    earliest_start = F.min("week").over(Window.partitionBy("name")) + max(_LOOKBACKS)
    history = weekly_units.filter("week < 0").withColumn("earliest", earliest_start)
    start_weeks = F.filter(
        candidate_starts, lambda start: start.between(col("earliest"), -horizon)
    )
    examples = checkpoint(
        _build_examples(history, start_weeks, horizon).select(
            *_FEATURES,
            (col("actual_units") - baseline).alias("label"),
            (1 / (1 + baseline)).alias("weight"),
        )
    )
    if examples.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS correction FROM __THIS__")]
        )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = LinearRegression(
        weightCol="weight", predictionCol="correction", regParam=1e-3, solver="normal"
    )
    return Pipeline(stages=[assembler, regression]).fit(examples)


def forecast_demand(
    model: PipelineModel,
    weekly_units: DataFrame,
    origin: dt.date,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Return the ``forecast``, eight-week baseline and actual units per product and future week."""
    # Skip the correction for products with no sales in the longest lookback: training saw none.
    correction = when(col(f"level_{max(_LOOKBACKS)}") > 0, col("correction")).otherwise(
        0
    )
    return model.transform(_build_examples(weekly_units, lit([0]), horizon)).select(
        "name",
        date_add(lit(origin), col("ahead") * 7).alias("week_start"),
        greatest(col(_BASELINE_COLUMN) + correction, lit(0.0)).alias("forecast"),
        col(_BASELINE_COLUMN).alias("baseline"),
        "actual_units",
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the baseline."""
    actual = col("actual_units")
    return forecasts.agg(
        F.sum(F.abs(col("forecast") - actual)).alias("forecast_error"),
        F.sum(F.abs(col("baseline") - actual)).alias("baseline_error"),
        F.sum("forecast").alias("forecast_units"),
        F.sum(actual).alias("actual_units"),
    )
