"""Top-k rankings, with or without ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from tillroll.functions.money import MONEY_TYPE, sum_money, share_pct
from tillroll.operators.joins import null_safe_join
from tillroll.operators.ordering import SortOrder, add_row_numbers

DEFAULT_TOP_K = 5

# Maps each ranking section to the product totals column it ranks by.
SECTION_METRICS = {
    "popularity": "times_purchased",
    "units": "units",
    "income": "income",
}


def validate_top_k(k: int) -> None:
    """Raise ``ValueError`` unless ``k`` is a positive integer."""
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"a ranking needs at least one rank, not {k!r}")


def get_top_k_rows(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark limits every partition to ``k`` rows per group before the shuffle, so a large group does
    not end up in one task.
    """
    validate_top_k(k)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_rows = df.withColumn("rank", row_number).filter(col("rank") <= k)
    return top_rows.withColumn("rank", col("rank").cast("bigint"))


def get_top_k_scores(scores: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return up to ``k`` top-scoring products per client, breaking ties by lowest ``item_id``."""
    return get_top_k_rows(scores, ["client"], [desc("score"), "item_id"], k)


def get_top_k_distinct_values(
    df: DataFrame, group_cols: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` highest distinct ``metric`` values per group, with a 1-based ``rank``."""
    return get_top_k_rows(
        df.select(*group_cols, "metric").distinct(), group_cols, [desc("metric")], k
    )


def with_dense_rank(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the global descending dense rank of ``input_col``. Null values get a null rank."""
    value_ranks = add_row_numbers(
        df.select(input_col).dropna().distinct(), [desc(input_col)], output_col
    )
    return df.join(value_ranks, input_col, "left")


def unpivot_sections(totals: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Unpivot each row of ``totals`` into one row per section, with its value as ``metric``."""
    unknown = set(sections) - set(SECTION_METRICS)
    if unknown:
        raise ValueError(
            f"cannot rank by {sorted(unknown)}; choose from {list(SECTION_METRICS)}"
        )

    def build_section_struct(section: str) -> Column:
        metric = col(SECTION_METRICS[section]).cast(MONEY_TYPE)
        return struct(lit(section).alias("section"), metric.alias("metric"))

    return totals.select("*", inline(array(*map(build_section_struct, sections))))


def get_top_products(
    totals: DataFrame, group_cols: Sequence[str], sections: Sequence[str], k: int
) -> DataFrame:
    """Return the products in the top ``k`` dense ranks per group and section, including ties.

    Only the distinct values are ranked and then joined back to the products, so tied products
    never have to be gathered in a single task. ``totals`` is read twice.
    """
    metrics = unpivot_sections(totals, sections)
    keys = [*group_cols, "section"]
    return null_safe_join(
        metrics, get_top_k_distinct_values(metrics, keys, k), [*keys, "metric"]
    )


def build_product_rankings(
    totals: DataFrame,
    group_cols: Sequence[str] = (),
    sections: Sequence[str] = tuple(SECTION_METRICS),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top products of each group, with their share of the group's total income.

    ``totals`` holds one row per group and product. It is read several times, so pass a stored or
    checkpointed table.
    """
    top_products = get_top_products(totals, group_cols, sections, k)
    group_income = totals.groupBy(*group_cols).agg(sum_money("income").alias("_whole"))
    if group_cols:
        top_products = null_safe_join(top_products, group_income, group_cols)
    else:
        top_products = top_products.withColumn("_whole", group_income.scalar())
    share = share_pct(col("income"), col("_whole")).alias("share_pct")
    return top_products.select(
        *group_cols, "section", "name", "rank", "metric", "income", share
    )
