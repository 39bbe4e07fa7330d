"""Queries that run the corpus operators with production settings on a folder of tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) for some of
the documents, and ``embeddings`` (vec_id, embedding). Vocabularies come from ``TOKENIZER_DIR``.
"""

from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillroll.llm import (
    byte_bpe,
    exact_dedup,
    importance_resampling,
    mixing,
    near_dedup,
    subword_lattice,
    top_k_search,
    toxicity,
    word_counts,
)
from tillroll.llm.selection import sample_labelled_documents
from tillroll.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tillroll.workspace import stage

TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SCAN_VOCABULARY = "byte_bpe_50k.tiktoken"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"

# Maximum number of labelled documents used to fit the quality target or the toxicity model.
MAX_EXAMPLES = 50_000

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with all its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL reference implementation of the named query."""
    return (
        Path(__file__)
        .with_name("sql")
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def fit_quality_log_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the importance model with documents labelled good as target and all documents as raw."""
    return importance_resampling.fit_log_ratios(
        _sample_good_documents(documents, labels), documents
    )


def fit_quality_filter(
    documents: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, importance_resampling.QualityThreshold]:
    """Fit the :func:`fit_quality_log_ratios` model and a threshold based on the good documents."""
    return importance_resampling.fit_filter(
        _sample_good_documents(documents, labels), documents
    )


def build_training_mixture(documents: DataFrame) -> mixing.MixtureConfig:
    """Configure round-robin weights 5, 2 and 1, 150% of the corpus size and at most two epochs."""
    return mixing.MixtureConfig(
        mixing.assign_round_robin_weights(documents, (5, 2, 1)),
        volume=1.5,
        max_epochs=2,
    )


def quality_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight under the quality model and whether it is kept."""
    documents = read_table(spark, folder, "documents")
    log_ratios, threshold = fit_quality_filter(
        documents, read_table(spark, folder, "labels")
    )
    return importance_resampling.compute_sample_report(
        documents, log_ratios, bar=threshold
    ).drop("text_hash")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, holding out a third of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    labels = labels.select("doc_id", col("toxic").alias("label"))
    model = toxicity.fit_toxicity(documents, labels, MAX_EXAMPLES)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_spans(col("offending"), "start", "end").alias("offending"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document is kept."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, find the ten others with the highest integer inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k_search.quantise("embedding", 1024).alias("vector")
    )
    return top_k_search.search_top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's subword and word log10 probabilities, holding out a seventh."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    counts = word_counts.count_words(documents.filter(~held_out))
    model = subword_lattice.SubwordModel.from_sentencepiece(
        resolve_tokenizer_path(SUBWORD_VOCABULARY)
    )
    model = subword_lattice.fit_piece_probabilities(model, counts)
    return subword_lattice.score_texts(documents, model, baseline=counts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    documents = read_table(spark, folder, "documents")
    return mixing.compute_allocation(documents, build_training_mixture(documents))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = read_ranks(resolve_tokenizer_path(TRAINING_VOCABULARY))
    summaries = {
        "n_tokens": size("ids").cast("bigint"),
        "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
    }
    encoded = byte_bpe.encode(
        read_table(spark, folder, "documents"), ranks
    ).withColumns(summaries)
    decoded = byte_bpe.decode(encoded, ranks, keep=["doc_id", *summaries])
    return decoded.select(
        "doc_id", *summaries, sha2("decoded", 256).alias("decoded_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 80% word-bigram Jaccard similarity and flag which ones are kept."""
    documents = read_table(spark, folder, "documents")
    return near_dedup.find_near_duplicates(
        documents, near_dedup.SimilarityConfig(words=2, similarity=0.8)
    )


def _sample_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    positive_labels = labels.filter("quality = 1").select(
        "doc_id", col("quality").alias("label")
    )
    return stage(
        sample_labelled_documents(documents, positive_labels, MAX_EXAMPLES), "target"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
