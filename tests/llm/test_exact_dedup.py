import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import to_multiset, rows
from tests.llm.corpora import (
    LONG_TEXT,
    assert_equals_sql,
    corpus,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tillroll.llm import exact_dedup, golomb, queries
from tillroll.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

DUPLICATE_DOCS = [
    (n, f"text{' ' * (1 + n % 3)}{n % 40 if n % 3 else 'hot'}") for n in range(150)
]
DUPLICATE_DOCS += [(n, f"single {n}") for n in range(150, 300)]


def brute_force_duplicates(documents):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in documents]
    for (doc_id, _), text in zip(documents, texts):
        group = [
            other_id
            for (other_id, _), other_text in zip(documents, texts)
            if other_text == text
        ]
        keep_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield doc_id, keep_id, len(group), doc_id == keep_id, digest


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**50)), st.integers(1, 2**50))
def test_golomb_round_trip(values, span):
    sorted_values = np.array(sorted(value % span for value in values), np.int64)
    assert list(
        golomb.decode(golomb.encode(sorted_values, span), len(sorted_values), span)
    ) == list(sorted_values)


def test_golomb_encoded_size_is_close_to_delta_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values, 10_000 << 10)) / len(values) < 11.7


@pytest.mark.parametrize("false_suspects", [1e-9, 20.0])
def test_fingerprint_collisions_do_not_affect_results(
    spark, false_suspects, several_partitions
):
    result_df = find_exact_duplicates(
        corpus(spark, *DUPLICATE_DOCS, partitions=5), false_suspects
    )
    assert rows(result_df) == to_multiset(*brute_force_duplicates(DUPLICATE_DOCS))


def test_duplicate_candidates_have_low_false_positive_rate(spark):
    hashed_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id doc_id", "xxhash64(id % 19000) hash"
    )
    candidates_df = exact_dedup._find_duplicate_candidates(
        hashed_df, 20_000, 0.001
    ).passed(hashed_df, col("doc_id"))
    assert (
        candidates_df.filter("doc_id % 19000 < 1000").count() == 2000
        and candidates_df.count() < 2150
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        *make_edge_case_rows(),
        (None, "one"),
        (1, "\tTwo Words "),
        (2, "Two Words"),
    ]
    edge_cases += [(3, LONG_TEXT), (4, LONG_TEXT + " "), (5, LONG_TEXT + "!")]
    assert rows(
        find_exact_duplicates(add_conflicting_columns(corpus(spark, *edge_cases)))
    ) == to_multiset(*brute_force_duplicates(edge_cases))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    documents = [*DUPLICATE_DOCS, *make_edge_case_rows(), (None, "one")]
    expected = {
        row
        for row, reference in zip(documents, brute_force_duplicates(documents))
        if reference[3]
    }
    deduped_df = drop_exact_duplicates(
        add_conflicting_columns(corpus(spark, *documents))
    )
    assert rows(deduped_df) == rows(add_conflicting_columns(corpus(spark, *expected)))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(corpus(spark)).collect()
        == drop_exact_duplicates(corpus(spark)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, tables):
    sql = queries.get_reference_sql("exact_copies")
    assert_equals_sql(queries.exact_copies(spark, tables), sql, tables, "documents")
