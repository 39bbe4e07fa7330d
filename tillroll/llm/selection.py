"""Filter and sample rows from a corpus or its sketches without shuffling the other rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    expr,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillroll.workspace import stage

MAX_FILTER_BLOCKS = 1 << 20
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 40


class BloomFilter:
    """A broadcast Bloom filter of at most 64 MB over the single column of materialised ``keys``.

    Each key hashes to a block of eight 64-bit words and sets one bit in each. There are no false
    negatives. The false positive rate is about 1 in 300 and rises beyond 40 million keys. The
    filter is always followed by an exact check, so false positives affect only performance. Lookup
    values must have the same type as the keys.
    """

    def __init__(self, keys: DataFrame, max_blocks: int = MAX_FILTER_BLOCKS):
        self._size = min(keys.count() // _KEYS_PER_BLOCK + 1, max_blocks)
        block, masks = self._place(keys[0])
        words = (bit_or(mask).alias(f"word_{n}") for n, mask in enumerate(masks))
        self._blocks = stage(keys.groupBy(block.alias("block")).agg(*words), "filter")

    def passed(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` might be in the filter."""
        return df.join(broadcast(self._blocks), self._holds(key), "left_semi")

    def stopped(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose ``key`` is definitely not in the filter."""
        return df.join(broadcast(self._blocks), self._holds(key), "left_anti")

    def _place(self, key: Column) -> tuple[Column, list[Column]]:
        bit_hash = xxhash64(xxhash64(key))
        positions = (
            shiftright(bit_hash, 6 * n).bitwiseAND(63) for n in range(_WORDS_PER_BLOCK)
        )
        masks = [
            call_function("shiftleft", expr("1L"), pos.cast("int")) for pos in positions
        ]
        return pmod(xxhash64(key), self._size), masks

    def _holds(self, key: Column) -> Column:
        block, masks = self._place(key)
        bit_checks = (
            self._blocks[n].bitwiseAND(mask) != 0 for n, mask in enumerate(masks, 1)
        )
        return reduce(operator.and_, bit_checks, self._blocks["block"] == block)


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the single column of ``excluded_keys``. Null keys are kept."""
    excluded_keys = stage(excluded_keys, "unwanted")
    bloom_filter = BloomFilter(excluded_keys)
    false_positives = bloom_filter.passed(df, key).join(
        excluded_keys, key == excluded_keys[0], "left_anti"
    )
    return bloom_filter.stopped(df, key).union(false_positives)


def first_row_per_group(
    df: DataFrame, group_key: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each ``group_key``, with all its columns.

    Spark limits each group to its first row before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    ranked = df.select(struct("*").alias("row"), row_number.alias("place"))
    return ranked.filter("place = 1").select("row.*")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids and return their ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Ids are chosen by hash, so the sample is
    deterministic. Rows with a null id or label are ignored, and an id with several labels gets the
    highest.
    """
    max_labels = (
        labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(F.max("label"))
    )
    sampled_labels = (
        max_labels.toDF("doc_id", "label")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", "text")
    return texts.join(broadcast(sampled_labels), "doc_id").select("text", "label")


def deterministic_uniform(salt: str, seed: int, *key_columns: Column | str) -> Column:
    """Return a pseudorandom number strictly between 0 and 1 that is stable across task retries."""
    bits = shiftrightunsigned(xxhash64(lit(f"{salt} {seed}"), *key_columns), 12)
    return (bits + 0.5) / float(1 << 52)
