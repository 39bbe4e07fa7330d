"""From a raw corpus to token ids: filter, deduplicate, mix and encode.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, regardless of name. Empty input produces
empty output, and text is never truncated. See the operator docstrings for how ties and duplicate
rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillroll.llm import (
    byte_bpe,
    exact_dedup,
    importance_resampling,
    mixing,
    near_dedup,
    queries,
)
from tillroll.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tillroll.session import build_session
from tillroll.workspace import new_temp_path, save, short_lived_stages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, using documents labelled high quality as the target.

    Null or empty text has weight 1. If no document is labelled high quality, all rows are kept.
    """
    log_ratios, threshold = queries.fit_quality_filter(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return importance_resampling.resample(docs, log_ratios, bar=threshold)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text with whitespace runs collapsed, keeping one row with the smallest id.

    Null and empty text are treated as equal, and null ids sort last.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates.

    Two texts are linked if they share at least 80% of their five-word shingles. Rows with no words
    or a null id are always kept.
    """
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(words=5, similarity=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the training mixture.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    return mixing.mix(docs, queries.build_training_mixture(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``source``, token ``ids`` and ``n_tokens``.

    Null text produces no tokens.
    """
    ranks = read_ranks(resolve_tokenizer_path(queries.TRAINING_VOCABULARY))
    encoded_df = byte_bpe.encode(docs, ranks, keep=["doc_id", "source"])
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final output, read back from storage.

    Each result is written to ``<output>/<stage>``, by default under ``spark.checkpoint.dir``.
    """
    output = output or new_temp_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        with short_lived_stages():
            docs = save(transform(spark, docs, sf_dir), f"{output}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder under which each stage's result is written"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables, args.output)
