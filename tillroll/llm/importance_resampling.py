"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora each get a generative model: a bag of hashed unigrams and bigrams. A
document's importance weight is its target probability divided by its raw probability. Adding Gumbel
noise to the log weights and taking the top k gives a weighted sample without replacement (Xie et
al., "Data Selection for Language Models via Importance Resampling", 2023).

Both models weight each text by the inverse of its number of exact or near duplicates, because
duplication says nothing about the quality of that text or any other.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, log, struct, xxhash64

from tillroll.llm.copy_counts import count_near_duplicates
from tillroll.llm.selection import deterministic_uniform, exclude_keys
from tillroll.llm.texts import (
    WORD_AND_PUNCT_BYTE_CLASSES,
    Tokens,
    map_texts,
    splitmix64_mix,
    map_text_partitions,
)
from tillroll.operators.ordering import add_row_numbers
from tillroll.session import run_concurrently
from tillroll.workspace import stage

NUM_BUCKETS = 1 << 17
SMOOTHING = 10.0

# Duplicate weights are summed in fixed point so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24

# Fraction of target texts that can be mislabelled without pulling the threshold down to their level.
_LOWER_QUANTILE = 0.02

# Allowed probability that any target-like text falls below the threshold by chance. It is split
# across the corpus's distinct texts, so the margin grows with their number.
_FALSE_REJECTS_PER_CORPUS = 0.01


class QualityThreshold(NamedTuple):
    """A text passes if its log weight is at least ``per_ngram * n_ngrams - margin``.

    The margin avoids rejecting texts that are too short to score reliably.
    """

    per_ngram: float
    margin: float


# Fallback for log ratios that have no target texts to fit a threshold on.
_DEFAULT_THRESHOLD = QualityThreshold(-0.05, 5.0)


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    smoothing: float = SMOOTHING,
) -> np.ndarray:
    """Return the log ratio of ``target`` to ``raw`` probability for each hash bucket.

    All texts in both tables are used, and a group of duplicates within a table counts as one text.
    The target model is smoothed towards the raw model with ``smoothing`` pseudocounts per bucket,
    so an n-gram is not penalised just because the target is small. If either table has no text,
    all ratios are one.
    """
    _, target_counts, raw_counts, _ = _count_target_and_raw_ngrams(
        target, raw, num_buckets
    )
    return _compute_log_ratios(target_counts, raw_counts, smoothing)


def fit_filter(
    target: DataFrame,
    raw: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    smoothing: float = SMOOTHING,
) -> tuple[np.ndarray, QualityThreshold]:
    """Return the log ratios of :func:`fit_log_ratios` and a threshold fitted on the target texts.

    Target texts are scored leave-one-out to make them comparable with the texts being filtered. The
    per-n-gram threshold is as far below the lower quantile of these scores as the median is above
    it, so a shift in all scores also shifts the threshold. If either table has no text, every
    document passes.
    """
    target_texts, target_counts, raw_counts, num_raw_texts = (
        _count_target_and_raw_ngrams(target, raw, num_buckets)
    )
    log_ratios = _compute_log_ratios(target_counts, raw_counts, smoothing)
    if not log_ratios.any():
        return log_ratios, QualityThreshold(0.0, 0.0)
    return log_ratios, _fit_threshold(
        _compute_leave_one_out_weights(
            target_texts, log_ratios, target_counts, smoothing
        ),
        num_raw_texts,
    )


def compute_sample_report(
    documents: DataFrame,
    log_ratios: np.ndarray,
    size: int | None = None,
    seed: int = 0,
    bar: QualityThreshold = _DEFAULT_THRESHOLD,
) -> DataFrame:
    """Sample ``size`` documents by importance weight and report the result for every row.

    Returns ``doc_id``, ``text_hash``, ``n_ngrams``, ``log_weight``, ``gumbel_key``, the ``rank`` by
    that key and whether the row is ``kept``. If ``size`` is None, sampling acts as a filter: the
    sample size is the number of documents that pass the threshold ``bar`` from :func:`fit_filter`,
    so a clean corpus is kept in full. Keys are then relative to the threshold; otherwise a long
    text with a slightly negative log weight per n-gram would rank below short low-quality texts.

    A null or empty text has weight one, and long texts are not truncated. The noise is derived from
    the seed, id and text, so null ids need no special handling and duplicate rows tie and get
    consecutive ranks. Empty input returns no rows. Other columns are ignored.
    """

    def compute_log_weights(texts: pa.Array) -> dict[str, np.ndarray]:
        tokens = Tokens.of(texts, WORD_AND_PUNCT_BYTE_CLASSES)
        per_token = log_ratios[_hash_ngrams(tokens, len(log_ratios))].sum(axis=0)
        return {"n_ngrams": 2 * tokens.counts(), "log_weight": tokens.sums(per_token)}

    hashed = documents.select(_document_key(documents).alias("row"), "text").select(
        "row.*", "text"
    )
    weighted = map_texts(
        hashed,
        compute_log_weights,
        "n_ngrams bigint, log_weight double",
        ["doc_id", "text_hash"],
    )
    noise = -log(-log(deterministic_uniform("resampling", seed, "doc_id", "text_hash")))
    adjusted_log_weight = col("log_weight") - col("n_ngrams") * (
        bar.per_ngram if size is None else 0.0
    )
    keyed = stage(
        weighted.withColumn("gumbel_key", adjusted_log_weight + noise), "weights"
    )
    if size is None:
        size = keyed.filter(adjusted_log_weight >= -bar.margin).count()
    ranked = add_row_numbers(keyed, [desc("gumbel_key"), "doc_id"], "rank")
    return ranked.withColumn("kept", col("rank") <= size)


def resample(
    documents: DataFrame,
    log_ratios: np.ndarray,
    size: int | None = None,
    seed: int = 0,
    bar: QualityThreshold = _DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows that :func:`compute_sample_report` keeps, with all their columns.

    If the cutoff falls within a group of duplicate rows, the whole group is dropped.
    """
    rejected = compute_sample_report(documents, log_ratios, size, seed, bar).filter(
        "NOT kept"
    )
    rejected_keys = rejected.select(struct("doc_id", "text_hash").alias("identity"))
    return exclude_keys(documents, _document_key(documents), rejected_keys)


def _document_key(documents: DataFrame) -> Column:
    return struct(documents["doc_id"], xxhash64(documents["text"]).alias("text_hash"))


def _hash_ngrams(tokens: Tokens, num_buckets: int) -> np.ndarray:
    """Return two rows of hash buckets: one for each token and one for the bigram ending at it.

    A bigram is hashed from the difference of its token hashes. All consecutive repeats therefore
    share a bucket, which exposes keyword stuffing even when the word itself is rare.
    """
    unigrams = tokens.hashes()
    prev_hashes = np.concatenate([np.zeros(1, np.uint64), unigrams])
    prev_hashes[tokens.offsets] = 0
    ngrams = np.stack([unigrams, splitmix64_mix(unigrams - prev_hashes[:-1])])
    return (((ngrams >> 32) * num_buckets) >> 32).view(np.int64)


def _count_target_and_raw_ngrams(
    target: DataFrame, raw: DataFrame, num_buckets: int
) -> tuple[DataFrame, np.ndarray, np.ndarray, float]:
    """Return distinct target texts, target and raw counts per bucket, and the raw text count."""

    def count_target() -> tuple[DataFrame, np.ndarray]:
        texts = count_near_duplicates(target)
        return texts, _count_ngrams(texts, num_buckets)[0]

    (target_texts, target_counts), (raw_counts, num_raw_texts) = run_concurrently(
        raw.sparkSession,
        count_target,
        lambda: _count_ngrams(count_near_duplicates(raw), num_buckets),
    )
    return target_texts, target_counts, raw_counts, num_raw_texts


def _count_ngrams(texts: DataFrame, num_buckets: int) -> tuple[np.ndarray, float]:
    """Return n-gram counts per bucket and the text count, which is summed in an extra bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets + 1, np.int64)
        for batch in batches:
            tokens = Tokens.of(batch["text"], WORD_AND_PUNCT_BYTE_CLASSES)
            token_weights = np.repeat(batch["share"].to_numpy(), tokens.counts())
            for ngrams in _hash_ngrams(tokens, num_buckets):
                np.add.at(counts, ngrams, token_weights)
            counts[-1] += batch["share"].to_numpy().sum()
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts = map_text_partitions(
        _add_duplicate_weight(texts),
        count_partition,
        "bucket bigint, seen bigint",
        ["share"],
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("seen").alias("seen")).toArrow()
    counts = (
        np.bincount(
            totals["bucket"].to_numpy(), totals["seen"].to_numpy(), num_buckets + 1
        )
        / _FIXED_POINT_SCALE
    )
    return counts[:-1], counts[-1]


def _add_duplicate_weight(texts: DataFrame) -> DataFrame:
    return texts.withColumn("share", ceil(_FIXED_POINT_SCALE / col("copies")))


def _compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    if not (target_counts.any() and raw_counts.any()):
        return np.zeros(len(raw_counts))
    raw_probs = raw_counts / raw_counts.sum()
    ratios = (target_counts + smoothing) / (raw_probs * target_counts.sum() + smoothing)
    return np.log(ratios / (raw_probs @ ratios))


def _compute_leave_one_out_weights(
    texts: DataFrame,
    log_ratios: np.ndarray,
    target_counts: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return each target text's log weight per n-gram and its variance, excluding its own counts."""

    def compute_weight_stats(batch: pa.Array) -> dict[str, np.ndarray]:
        tokens = Tokens.of(batch, WORD_AND_PUNCT_BYTE_CLASSES)
        ngrams = _hash_ngrams(tokens, len(log_ratios))
        text_indices = tokens.owners()
        text_bucket_keys = (text_indices * len(log_ratios) + ngrams).ravel()
        _, inverse, own_counts = np.unique(
            text_bucket_keys, return_inverse=True, return_counts=True
        )
        other_counts = np.maximum(
            target_counts[ngrams] - own_counts[inverse].reshape(ngrams.shape), 0
        )
        correction = np.log(
            (other_counts + smoothing) / (target_counts[ngrams] + smoothing)
        )
        per_token = (log_ratios[ngrams] + correction).sum(axis=0)
        n_ngrams = 2 * tokens.counts()
        mean = tokens.sums(per_token) / np.maximum(n_ngrams, 1)
        variance = tokens.sums((per_token - 2 * mean[text_indices]) ** 2) / np.maximum(
            n_ngrams, 1
        )
        return {"n_ngrams": n_ngrams, "mean": mean, "variance": variance}

    schema = "n_ngrams bigint, mean double, variance double"
    return map_texts(
        _add_duplicate_weight(texts), compute_weight_stats, schema, ["share"]
    ).filter("n_ngrams > 0")


def _fit_threshold(weight_stats: DataFrame, num_raw_texts: float) -> QualityThreshold:
    weight = col("share").cast("decimal(10,0)")
    weighted_sums = (
        F.sum(weight * col(name).cast("decimal(18,6)"))
        for name in ("n_ngrams", "variance")
    )
    histogram = weight_stats.groupBy(F.round("mean", 3)).agg(
        F.sum(weight), *weighted_sums
    )
    means, weights, lengths, variances = np.array(
        sorted(histogram.collect()), np.float64
    ).T
    lower_quantile, median = np.quantile(
        means, [_LOWER_QUANTILE, 0.5], weights=weights, method="inverted_cdf"
    )
    mean_length = lengths.sum() / weights.sum()
    variance = variances.sum() / weights.sum()

    # Small samples understate the spread, but noise alone puts the quantile two standard errors down.
    drift = 2 * max(median - lower_quantile, 2 * np.sqrt(variance / mean_length))
    # A random walk with this drift ever drops by m with probability exp(-2 m drift / variance).
    false_reject_rate = _FALSE_REJECTS_PER_CORPUS / max(num_raw_texts, 1)
    margin = -np.log(false_reject_rate) * variance / (2 * drift) if drift else 0.0
    return QualityThreshold(float(median - drift), float(margin))
