"""Corpus word counts and a baseline unigram model with add-one (Laplace) smoothing.

Texts are ASCII-lowercased and split on ASCII whitespace. Each text also has an end token, which is
counted as the empty word.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from tillroll.llm.texts import (
    LARGE_BLOCK_BYTES,
    WORD_BYTE_CLASSES,
    Tokens,
    map_texts,
    sizes_to_offsets,
    map_text_partitions,
)
from tillroll.operators.joins import null_safe_join
from tillroll.workspace import stage

END_TOKEN = b""

MAX_COMMON_WORDS = 1 << 21
_MAX_COMMON_WORD_LENGTH = 32


def count_words(documents: DataFrame) -> DataFrame:
    """Count words over the full texts and return a staged table of binary ``word`` and ``count``."""

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            tokens = Tokens.of(pc.ascii_lower(block["text"]), WORD_BYTE_CLASSES)
            words = pa.concat_arrays(
                [tokens.vocabulary.cast(pa.binary()), pa.array([END_TOKEN])]
            )
            counts = np.append(np.bincount(tokens.codes), len(block))
            yield pa.record_batch({"word": words, "count": counts})

    schema = "word binary, count bigint"
    partial_counts = map_text_partitions(
        documents, count_partition, schema, block_bytes=LARGE_BLOCK_BYTES
    )
    return stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )


def score_add_one(
    documents: DataFrame,
    word_counts: DataFrame,
    max_common_words: int = MAX_COMMON_WORDS,
    **extra_scorers: Callable[[Tokens], np.ndarray],
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and the add-one ``base_score``.

    The score is the sum of ``log10((c + 1) / (N + V + 1))`` over a text's tokens, where ``c`` is the
    token's count in ``word_counts``, ``N`` the total count and ``V`` the vocabulary size. Each of
    ``extra_scorers`` adds a score column named after its keyword, computed in the same pass.

    Short words with relative frequency above ``1 / max_common_words`` are sent to every task. There
    are at most ``max_common_words`` of them, and the map-side lookup keeps hot keys out of the join.
    The remaining words are joined, so all counts are used.

    Rows are scored independently and without truncation, including duplicates and null ids. Null
    or empty text is scored as the end token alone. Empty input returns no rows. Other columns are
    ignored.
    """
    total_tokens, vocab_size = word_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    is_short = length("word") <= _MAX_COMMON_WORD_LENGTH
    is_common = (is_short & (col("count") > total_tokens / max_common_words)) | (
        col("word") == END_TOKEN
    )
    common_words = word_counts.filter(is_common).toArrow().combine_chunks()

    def lookup_common_counts(words: pa.Array) -> np.ndarray:
        indices = pc.index_in(
            words.cast(pa.binary()), common_words["word"].combine_chunks()
        )
        return common_words["count"].take(indices).fill_null(0).to_numpy()

    end_count = int(lookup_common_counts(pa.array([END_TOKEN]))[0])

    def score_common_words(texts: pa.Array) -> dict[str, pa.Array]:
        tokens = Tokens.of(pc.ascii_lower(texts), WORD_BYTE_CLASSES)
        common_counts = lookup_common_counts(tokens.vocabulary)
        is_rare = (common_counts == 0)[tokens.codes]
        rare_tokens = tokens.vocabulary.take(tokens.codes[is_rare]).cast(pa.binary())
        rare_offsets = sizes_to_offsets(is_rare)[tokens.offsets]
        return {
            "tokens": tokens.counts() + 1,
            "known": tokens.counts() - np.diff(rare_offsets) + (end_count > 0),
            "gain": tokens.sums(np.log10(common_counts + 1)[tokens.codes])
            + math.log10(end_count + 1),
            "rare": pa.ListArray.from_arrays(rare_offsets, rare_tokens),
            **{name: scorer(tokens) for name, scorer in extra_scorers.items()},
        }

    schema = "tokens bigint, known bigint, gain double, rare array<binary>"
    schema += "".join(f", {name} double" for name in extra_scorers)
    scores = map_texts(
        documents, score_common_words, schema, block_bytes=LARGE_BLOCK_BYTES
    )
    scores = stage(scores.withColumn("row", monotonically_increasing_id()), "scores")

    rare_words = scores.select("row", explode("rare").alias("word"))
    rare_scores = null_safe_join(
        rare_words, word_counts.filter(~is_common), "word"
    ).groupBy("row")
    rare_scores = rare_scores.agg(count("*"), F.sum(log10(col("count") + 1)))
    scores = scores.join(
        rare_scores.toDF("row", "rare_known", "rare_gain"), "row", "left"
    )
    log_numerator = col("gain") + zeroifnull("rare_gain")
    return scores.select(
        "doc_id",
        col("tokens").alias("n_tokens"),
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            log_numerator - col("tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
        *extra_scorers,
    )
