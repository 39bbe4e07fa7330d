"""Null-safe joins and joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr

from tillroll.workspace import stage

JoinKeys = str | Sequence[str]

# Sampling this fraction of a large table is enough to detect its hot keys.
_SAMPLE_FRACTION = 0.01


def null_safe_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but treat null keys as equal.

    This join never shares a shuffle with an upstream or downstream aggregation. Sharing one would
    prevent adaptive query execution from splitting a hot key across tasks.
    """
    aliases = {key: f"_right_{key}" for key in ([on] if isinstance(on, str) else on)}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed fact table to a derived lookup table.

    ``lookup`` is materialized first so Spark knows its actual size. Below the session's broadcast
    threshold it is broadcast and ``facts`` is not shuffled; above it, hot keys are split.
    """
    return null_safe_join(facts, stage(lookup, "lookup"), on, how)


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: str, broadcast_limit: int
) -> DataFrame:
    """Run an inner :func:`null_safe_join` without shuffling the fact rows of hot keys.

    The ``lookup`` rows for at most ``broadcast_limit`` keys are broadcast, and only the remaining
    facts can be shuffled. Hot keys are detected by sampling, which affects performance but never
    the result. Both sides are read more than once, so pass materialized tables.
    """
    if lookup.count() <= broadcast_limit:
        return null_safe_join(facts, broadcast(lookup), on)
    key_counts = (
        facts.select(on)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(on)
        .agg(count("*").alias("_uses"))
    )
    hot_keys = key_counts.orderBy(desc("_uses"), on).limit(broadcast_limit).select(on)
    hot_lookup = broadcast(
        stage(null_safe_join(lookup, hot_keys, on, "left_semi"), "common")
    )
    remaining_facts = null_safe_join(facts, hot_lookup, on, "left_anti")
    return null_safe_join(facts, hot_lookup, on).unionByName(
        null_safe_join(remaining_facts, lookup, on)
    )
