"""Find product names that differ only by case, whitespace or a single character."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    xxhash64,
)

from tillroll.functions.text import normalize_name
from tillroll.session import parallelism
from tillroll.workspace import checkpoint, stage

# Short names that differ by one character, such as EGGS X6 and EGGS X8, are different products.
MIN_NORMALIZED_LENGTH = 8


def find_name_variants(
    lines: DataFrame, min_length: int = MIN_NORMALIZED_LENGTH
) -> DataFrame:
    """Return name pairs within edit distance 1 after normalization, with their line counts."""
    names = checkpoint(
        lines.groupBy("name")
        .agg(struct("name", count("*").alias("lines")).alias("entry"))
        .select(normalize_name(col("name")).alias("folded"), "entry")
    )
    # Filter after the checkpoint, or predicate pushdown would normalize the name of every line.
    names = names.filter(length("folded") >= min_length)
    entry_a = least("entry", "other_entry")
    entry_b = greatest("entry", "other_entry")
    return (
        _find_near_duplicates(names.groupBy("folded").count())
        .join(names, "folded")
        .join(names.toDF("other", "other_entry"), "other")
        .filter("distance = 1 OR entry < other_entry")
        .select(
            entry_a["name"].alias("name_a"),
            entry_b["name"].alias("name_b"),
            "distance",
            entry_a["lines"].alias("lines_a"),
            entry_b["lines"].alias("lines_b"),
        )
    )


def _find_near_duplicates(name_counts: DataFrame) -> DataFrame:
    """Return pairs of normalized names (``folded``) at edit ``distance`` 1.

    A normalized name shared by several raw names is also paired with itself at distance 0.

    Two strings are one substitution apart if they match after deleting the same position, and one
    insertion apart if deleting a character from one yields the other. Each name and all its
    single-character deletions therefore serve as join keys for candidate pairs. Keys are hashed, so
    a long name costs one narrow row per character. Levenshtein distance then verifies each pair.
    """
    repartitioned = name_counts.repartition(
        parallelism(name_counts.sparkSession), "folded"
    )
    name_counts = checkpoint(
        repartitioned.withColumn("id", monotonically_increasing_id())
    )
    # Position 0 represents the name with no character deleted.
    positions = name_counts.withColumn(
        "position", explode(sequence(lit(0), length("folded")))
    )
    join_key = xxhash64(_delete_char_at(col("folded"), col("position"))).alias("key")
    keys = stage(positions.select("id", "position", join_key), "name-keys")
    other_keys = keys.withColumnRenamed("id", "other_id")

    substitution_pairs = keys.join(other_keys, ["position", "key"]).filter(
        "id < other_id"
    )
    full_name_keys = other_keys.filter("position = 0").drop("position")
    insertion_pairs = keys.filter("position > 0").join(full_name_keys, "key")
    return (
        substitution_pairs.unionByName(insertion_pairs)
        .select("id", "other_id")
        .distinct()
        .join(name_counts, "id")
        .join(name_counts.selectExpr("id AS other_id", "folded AS other"), "other_id")
        .select("folded", "other", levenshtein("folded", "other", 1).alias("distance"))
        .filter("distance = 1")
        .union(
            name_counts.filter("count > 1").selectExpr("folded", "folded AS other", "0")
        )
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return concat(left(text, position - 1), substr(text, position + 1))
