"""Tests for large-cluster conditions: shuffle loss and data skew (one group has 1/3 of rows)."""

import pytest
from pyspark.sql.functions import col, concat_ws, lit, md5, when

from tests.comparing import rows
from tests.executions import rows_made
from tests.llm.corpora import generate_text
from tillroll.llm import queries
from tillroll.llm.exact_dedup import find_exact_duplicates
from tillroll.llm.near_dedup import SimilarityConfig, find_near_duplicates

NUM_ROWS = 6000


@pytest.mark.parametrize(
    "query", [queries.quality_draw, queries.exact_copies, queries.source_mix]
)
def test_results_are_unchanged_after_shuffle_loss(
    request, spark, tables, query, several_partitions
):
    baseline = rows(query(spark, tables))
    request.getfixturevalue("shuffles_keep_getting_lost")
    assert rows(query(spark, tables)) == baseline


def make_skewed_corpus(spark, hot_text):
    """Build a corpus where every third row uses ``hot_text`` and the rest have unrelated text."""
    text = when(col("id") % 3 == 0, hot_text).otherwise(md5(col("id").cast("string")))
    return spark.range(0, NUM_ROWS, 1, 4).select(
        col("id").alias("doc_id"), text.alias("text")
    )


def test_exact_dedup_shuffles_only_candidates_and_preaggregates_skewed_group(spark):
    with rows_made(spark, "partial_min") as shuffle_row_counts:
        result = find_exact_duplicates(
            make_skewed_corpus(spark, lit(generate_text(0)))
        ).collect()
    assert (
        sum(row.keep_id == 0 and row.group_size == NUM_ROWS // 3 for row in result)
        == NUM_ROWS // 3
    )
    assert 4 <= sum(shuffle_row_counts) < NUM_ROWS / 100


def test_near_dedup_clusters_skewed_group_without_materializing_all_pairs(spark):
    docs_df = make_skewed_corpus(
        spark, concat_ws(" ", lit(generate_text(0, 100)), "id")
    )
    with rows_made(spark, "MapInArrow") as row_counts:
        result = find_near_duplicates(
            docs_df, SimilarityConfig(block_shingles=30_000)
        ).collect()
    assert all(
        row.component_id == (row.doc_id if row.doc_id % 3 else 0) for row in result
    )
    assert max(row_counts) == NUM_ROWS
