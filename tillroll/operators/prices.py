"""Price history and detection of likely data entry errors in purchase lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, lag, lead, struct

from tillroll.functions.money import AMOUNT, rounded_price
from tillroll.operators.histograms import lower_median, with_cumulative_count
from tillroll.operators.joins import join_lookup


def _with_price(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "price", rounded_price(col("amount"), col("units")).cast(AMOUNT)
    )


def build_price_periods(lines: DataFrame) -> DataFrame:
    """Build each product's price history as periods of constant price.

    The daily price is the mode of that day's sale prices, with ties going to the highest. Days
    without sales do not end a period, and the last period has a null ``valid_to``. The window
    functions process one row per product and day.
    """
    sales = _with_price(lines.filter("units > 0 AND amount > 0"))
    daily_prices = (
        sales.groupBy("name", "purchase_date", "price")
        .count()
        .groupBy("name", "purchase_date")
        .agg(F.max(struct("count", "price"))["price"].alias("price"))
    )
    date_window = Window.partitionBy("name").orderBy("purchase_date")
    price_changed = ~col("price").eqNullSafe(lag("price").over(date_window))
    periods = (
        daily_prices.withColumn("period", count_if(price_changed).over(date_window))
        .groupBy("name", "period", "price")
        .agg(
            F.min("purchase_date").alias("valid_from"), count("*").alias("selling_days")
        )
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("name").orderBy("valid_from")
    )
    return periods.select(
        "name",
        "valid_from",
        date_sub(next_start, 1).alias("valid_to"),
        "price",
        "selling_days",
    )


def find_price_outliers(
    lines: DataFrame, factor: int = 3, min_lines: int = 3
) -> DataFrame:
    """Return lines priced above ``median * factor`` or below ``median / factor``, per product.

    Products with fewer than ``min_lines`` lines or without a positive median are skipped.
    """
    priced_lines = _with_price(lines.filter("units != 0"))
    histogram = with_cumulative_count(
        priced_lines.groupBy("name", "price").count(), "name", "price"
    )
    medians = (
        histogram.groupBy("name")
        .agg(lower_median("price").alias("median_price"), F.sum("count").alias("lines"))
        .filter((col("lines") >= min_lines) & (col("median_price") > 0))
    )
    price = col("price")
    median = col("median_price")
    return (
        join_lookup(priced_lines, medians, "name")
        .filter((price > median * factor) | (price * factor < median))
        .select("client", "ticket_id", "name", "purchase_date", "price", "median_price")
    )
