"""Count near-duplicates of each text, so a corpus model can weight each group as one document.

Texts are near-duplicates if their five-word shingle sketches match in any LSH band. A pair sharing
80% of its shingles is missed with probability 3 in a million, and a pair sharing 20% matches 1% of
the time. Matches are not verified against the full shingle sets, since they only affect weighting.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, xxhash64

from tillroll.llm import hyperminhash
from tillroll.llm.selection import BloomFilter, first_row_per_group
from tillroll.llm.texts import map_texts
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import stage

_WORDS, _BANDS, _BAND_WIDTH = 5, 32, 5


def count_near_duplicates(documents: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with ``copies``, the number of distinct texts in its group.

    Each text is grouped under the smallest hash it shares a band with. Only duplicate candidates
    are shuffled, and identical texts only once per task. Other columns are ignored.
    """
    texts = documents.select(xxhash64("text").alias("hash"), "text")
    hash_col = col("hash")
    band_keys = stage(
        map_texts(texts, _compute_band_keys, "bands array<bigint>", ["hash"]), "bands"
    )
    bucket_members = band_keys.select(explode("bands").alias("bucket"), "hash")
    buckets = bucket_members.groupBy("bucket").agg(
        F.min("hash").alias("anchor"), count("*").alias("n")
    )
    shared_buckets = stage(buckets.filter("n > 1").drop("n"), "buckets")
    anchors = (
        null_safe_join(bucket_members, shared_buckets, "bucket")
        .groupBy("hash")
        .agg(F.min("anchor"))
    )
    anchors = stage(anchors.toDF("hash", "anchor"), "anchors")
    group_sizes = null_safe_join(anchors, anchors.groupBy("anchor").count(), "anchor")

    candidate_filter = BloomFilter(anchors.select("hash"))
    deduplicated = first_row_per_group(
        candidate_filter.passed(texts, hash_col), hash_col, [col("text")]
    )
    with_counts = null_safe_join(deduplicated, group_sizes, "hash", "left")
    singletons = candidate_filter.stopped(texts, hash_col).select(
        "text", lit(1).cast("bigint").alias("copies")
    )
    return singletons.union(with_counts.select("text", coalesce("count", lit(1))))


def _compute_band_keys(texts: pa.Array) -> dict[str, pa.Array]:
    registers = hyperminhash.sketch(*hyperminhash.hash_shingles(texts, _WORDS))
    keys = hyperminhash.compute_band_keys(registers, _BAND_WIDTH)[:, :_BANDS]
    return {"bands": pa.FixedSizeListArray.from_arrays(keys.ravel(), _BANDS)}
