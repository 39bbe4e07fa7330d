"""Mix sources to target weights by upsampling small sources and downsampling large ones.

Each source gets a target word count, which is first filled with as many full epochs as fit. The
remainder is a weighted sample without replacement: each document's sampling key is an exponential
variate divided by its quality, and documents are selected in key order until their words cover the
remainder (Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir", 2006).

Only keys and sizes are sorted, and range partitioning spreads a large source over many tasks. The
result is a plan with one row per source, which determines each document's number of copies.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    struct,
    try_divide,
    zeroifnull,
)

from tillroll.llm.selection import deterministic_uniform
from tillroll.llm.texts import (
    BLOCK_BYTES,
    WORD_BYTE_CLASSES,
    Tokens,
    limit_arrow_batch_size,
    slice_by_size,
    sanitised_text,
)
from tillroll.operators.joins import null_safe_join, join_lookup
from tillroll.operators.ordering import add_row_numbers, add_running_totals
from tillroll.workspace import stage


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a mixture.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are
    excluded. A budget of ``volume`` times the corpus word count is split across sources by weight.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    to the other sources.

    ``quality`` is a document's sampling weight; documents with a null or non-positive value are
    sampled last. It defaults to the fraction of words that differ from the preceding word.
    """

    weights: DataFrame
    volume: float = 1.0
    max_epochs: int = 2
    quality: Column | None = None
    seed: int = 0


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    numbered = add_row_numbers(sources, [asc_nulls_last("source")], "place", start=0)
    weight_index = (col("place") % len(weights)).cast("int")
    return numbered.select(
        "source", get(lit([float(w) for w in weights]), weight_index).alias("weight")
    )


def compute_allocation(documents: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute how much each row of ``doc_id``, ``source`` and ``text`` contributes to the mixture.

    Returns ``doc_id``, its ``size`` in words, ``source_size``, the source's ``target``, the words
    ``taken``, ``source`` and ``copies``. Texts are never truncated, so a source can miss its target
    by up to half a document.

    A null source is treated as a separate source, and a null or empty text has size 0. Sampling
    keys are derived from the seed, id and text, so results are deterministic and null ids need no
    special handling. Duplicate rows are each counted and, because their keys tie, get the same
    number of copies. Empty input returns no rows. Other columns are ignored unless ``quality``
    references them.
    """
    doc_stats = stage(
        _add_size_and_sampling_key(documents, mixture, col("doc_id")), "sizes"
    )
    allocation = join_lookup(
        doc_stats, _build_sampling_plan(doc_stats, mixture), "source"
    ).withColumn("copies", _num_copies())
    allocated_words = (col("size") * col("copies")).alias("taken")
    doc_id = col("row").alias("doc_id")
    return allocation.select(
        doc_id, "size", "source_size", "target", allocated_words, "source", "copies"
    )


def mix(documents: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each row, with all its columns, once per copy from :func:`compute_allocation`."""
    doc_stats = _add_size_and_sampling_key(documents, mixture, struct("*"))
    plan = _build_sampling_plan(stage(doc_stats.drop("row"), "sizes"), mixture)
    repeats = explode(array_repeat(lit(0), _num_copies()))
    return join_lookup(doc_stats, plan, "source").select("row", repeats).select("row.*")


def _add_size_and_sampling_key(
    documents: DataFrame, mixture: MixtureConfig, row: Column
) -> DataFrame:
    """Return ``row``, ``source``, ``size`` and the sampling ``key`` for each document."""
    word_stats = arrow_udf(_count_words, "size bigint, variety double")(
        sanitised_text()
    )
    quality = (
        word_stats["variety"]
        if mixture.quality is None
        else mixture.quality.cast("double")
    )
    exponential_variate = -log(
        deterministic_uniform("mixing", mixture.seed, "doc_id", "text")
    )
    key = exponential_variate / greatest(nanvl(quality, lit(0.0)), lit(1e-300))
    columns = (
        row.alias("row"),
        "source",
        word_stats["size"].alias("size"),
        key.alias("key"),
    )
    return limit_arrow_batch_size(documents).select(*columns)


def _count_words(texts: pa.Array) -> pa.Array:
    sizes = np.zeros(len(texts), np.int64)
    run_counts = np.zeros(len(texts))
    for block in slice_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
        tokens = Tokens.of(texts[block], WORD_BYTE_CLASSES)
        is_run_start = np.diff(tokens.codes, prepend=-1, append=-1) != 0
        is_run_start[tokens.offsets] = True
        sizes[block], run_counts[block] = tokens.counts(), tokens.sums(
            is_run_start[:-1]
        )
    return pa.StructArray.from_arrays(
        [sizes, run_counts / np.maximum(sizes, 1)], ["size", "variety"]
    )


def _build_sampling_plan(doc_stats: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return ``source_size``, ``target``, full ``epochs`` and the ``last_key`` sampled per source."""
    sources = _compute_source_targets(doc_stats, mixture)
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    sources = add_running_totals(sources, ["source"], through=col("source_size"))
    sources = stage(sources.withColumn("epochs", epochs), "sources")

    # Sample a document if more than half of it fits in the target remaining after the full epochs.
    ordered = add_running_totals(
        doc_stats.drop("row"), ["source", "key"], reached=col("size")
    )
    midpoint = expr("reached - (through - source_size) - size / 2")
    remaining_words = expr("target - epochs * source_size")
    sampled = null_safe_join(ordered, sources, "source").filter(
        midpoint < remaining_words
    )
    last_keys = sampled.groupBy("source").agg(F.max("key").alias("last_key"))
    return null_safe_join(sources, last_keys, "source", "left")


def _compute_source_targets(doc_stats: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return ``source``, ``source_size`` and the ``target`` word count, found by water-filling.

    Sources reach their cap in order of cap divided by weight. For each source, assuming that only
    the preceding sources are capped gives a number of words per unit weight for the rest. The
    largest of these values is the correct one.
    """
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = mixture.weights.filter("weight > 0").groupBy("source").max("weight")
    sources = null_safe_join(sizes, weights.toDF("source", "weight"), "source", "left")
    cap = col("source_size") * mixture.max_epochs
    weight = col("weight").cast("double")
    sources = stage(sources.withColumn("fills_at", cap / weight), "sources")

    budget = sources.agg(F.sum("source_size")).scalar() * mixture.volume
    total_weight = sources.agg(F.sum(weight)).scalar()
    order_by = ["fills_at", "source"]
    running_totals = add_running_totals(
        sources.filter(weight > 0), order_by, limits=cap, weights=weight
    )
    fill_level = try_divide(
        budget - col("limits") + cap, total_weight - col("weights") + weight
    )
    words_per_weight = running_totals.agg(F.max(fill_level)).first()[0] or 0.0
    target = least(cap.cast("double"), zeroifnull(weight) * words_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def _num_copies() -> Column:
    return expr("int(epochs) + IF(key <= last_key, 1, 0)")
