"""Find exact duplicate documents while shuffling very little text.

Partitions first exchange short fingerprints (Sanders, Schlag and Müller, "Communication Efficient
Algorithms for Fundamental Big Data Problems", 2013):

1. Each partition sorts the distinct fingerprints of its texts, splits them by range and sends
   each range, Golomb-coded, to its reducer (the ``owner``).
2. The reducer replies to each message with a bitmap of the fingerprints also seen in others.
3. Rows with such a fingerprint, or one repeated within their partition, are *candidates*.
4. Candidate texts are shuffled and compared byte by byte. Only this step confirms a duplicate.

A partition sends one fingerprint and one text per duplicate group, regardless of the group's size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    xxhash64,
)

from tillroll.llm import golomb
from tillroll.llm.selection import BloomFilter, first_row_per_group
from tillroll.operators.joins import join_lookup
from tillroll.session import parallelism
from tillroll.workspace import stage

FALSE_POSITIVE_RATE = 1 / 1024

_ROWS_PER_REDUCER = 1 << 21
_BATCHES_PER_MAPPER = 100


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, treating null as empty."""
    # Most runs are a single space and need no replacement, so the pattern skips them.
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")


def find_exact_duplicates(
    documents: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Rows are grouped by their full :func:`normalised_text`, so null and empty texts share a group.
    ``keep_id`` is the group's smallest id. ``false_positive_rate`` is the fraction of unique texts
    whose fingerprint may collide; it affects cost but never the result.

    Null ids sort last. Identical input rows are each counted and returned, so every repeat of the
    retained row is marked as kept. Empty input returns no rows. Other columns are ignored.
    """
    texts = documents.select(_id().alias("doc_id"), normalised_text().alias("text"))
    digest = sha2("text", 256).alias("text_sha256")
    hashed = stage(
        texts.select("doc_id", digest, xxhash64("text").alias("hash")), "hashes"
    )
    candidate_filter = _find_duplicate_candidates(
        hashed, hashed.count(), false_positive_rate
    )

    groups = (
        candidate_filter.passed(documents, _id())
        .groupBy(normalised_text().alias("text"))
        .agg(F.min(_id()).alias("keep_id"), F.count("*").alias("group_size"))
        .select(digest, "keep_id", "group_size")
    )
    singleton_cols = {"keep_id": col("doc_id"), "group_size": lit(1)}
    rows = join_lookup(candidate_filter.passed(hashed, _id()), groups, "text_sha256")
    rows = rows.unionByName(
        candidate_filter.stopped(hashed, _id()).withColumns(singleton_cols)
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return rows.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_exact_duplicates` group.

    The row with the smallest id is kept; ties are broken by the smallest raw text.
    """
    hashed = documents.select(
        _id().alias("doc_id"), xxhash64(normalised_text()).alias("hash")
    )
    candidate_filter = _find_duplicate_candidates(
        hashed, documents.count(), false_positive_rate
    )
    order = [asc_nulls_last("doc_id"), asc_nulls_last("text")]
    deduplicated = first_row_per_group(
        candidate_filter.passed(documents, _id()), normalised_text(), order
    )
    return candidate_filter.stopped(documents, _id()).union(deduplicated)


def _id() -> Column:
    return col("doc_id").cast("bigint")


def _find_duplicate_candidates(
    hashed: DataFrame, num_rows: int, false_positive_rate: float
) -> BloomFilter:
    """Exchange fingerprints of ``num_rows`` hashes and return a Bloom filter of candidate ids."""
    num_tasks = parallelism(hashed.sparkSession)
    num_reducers = max(
        math.ceil(num_rows / _ROWS_PER_REDUCER),
        min(num_tasks, math.isqrt(num_rows) + 1),
    )
    exchange = _FingerprintExchange(
        num_reducers,
        span=math.ceil(max(num_rows, 1) / false_positive_rate / num_reducers),
    )

    # Materialize the requests so responses still join to the right rows if an executor is lost.
    requests = hashed.select("doc_id", "hash").mapInArrow(
        exchange.send,
        "owner bigint, count bigint, code binary, ids array<array<bigint>>",
    )
    requests = stage(
        requests.withColumn("message", monotonically_increasing_id()), "messages"
    )
    requests_by_reducer = (
        requests.drop("ids")
        .repartition(min(num_reducers, num_tasks), "owner")
        .groupBy("owner")
    )
    responses = requests_by_reducer.applyInArrow(
        lambda messages: exchange.answer(messages),
        "message bigint, bitmap array<tinyint>",
    )

    candidates_expr = "filter(ids, (same, i) -> size(same) > 1 OR getbit(bitmap[int(i / 8)], i % 8) = 1)"
    candidate_ids = join_lookup(requests, responses, "message").selectExpr(
        f"explode(flatten({candidates_expr})) AS doc_id"
    )
    return BloomFilter(stage(candidate_ids, "suspects"))


@dataclass(frozen=True)
class _FingerprintExchange:
    """Range-partitions fingerprints in ``[0, owners * span)``, with ``span`` values per reducer."""

    owners: int
    span: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a message per reducer, along with the document ``ids`` for each fingerprint."""
        while batch_group := list(islice(batches, _BATCHES_PER_MAPPER)):
            rows = pa.concat_batches(batch_group)
            fingerprints = rows["hash"].to_numpy() % (self.owners * self.span)
            order = np.argsort(fingerprints)
            distinct, first_indices = np.unique(fingerprints[order], return_index=True)
            ids = pa.ListArray.from_arrays(
                np.append(first_indices, len(rows)), rows["doc_id"].take(order)
            )

            reducer_ids, starts = np.unique(distinct // self.span, return_index=True)
            offsets = np.append(starts, len(distinct))
            shards = (
                distinct[start:stop] % self.span for start, stop in pairwise(offsets)
            )
            yield pa.record_batch(
                {
                    "owner": reducer_ids,
                    "count": np.diff(offsets),
                    "code": [golomb.encode(shard, self.span) for shard in shards],
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )

    def answer(self, messages: pa.Table) -> pa.Table:
        """Return a bitmap for each of a reducer's messages, flagging fingerprints seen in others."""
        counts = messages["count"].to_pylist()
        payloads = messages["code"].to_pylist()
        shards = [
            golomb.decode(payload, count, self.span)
            for payload, count in zip(payloads, counts)
        ]
        _, inverse, frequencies = np.unique(
            np.concatenate(shards), return_inverse=True, return_counts=True
        )
        duplicate_masks = np.split(frequencies[inverse] > 1, np.cumsum(counts)[:-1])
        bitmaps = [
            np.packbits(mask, bitorder="little").view(np.int8)
            for mask in duplicate_masks
        ]
        return pa.table({"message": messages["message"], "bitmap": bitmaps})
