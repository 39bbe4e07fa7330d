import os
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    LONG_TEXT,
    corpus,
    make_edge_case_rows,
    generate_text,
    stored,
    add_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.byte_bpe import decode
from tillroll.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tillroll.workspace import save


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = spark.range(0, 60, 2).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def collect_stage_results(spark, documents_df, folder):
    results = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        results[name] = documents_df = save(
            stage_fn(spark, documents_df, folder), f"{folder}/{name}"
        )
    return results


def test_each_stage_processes_previous_stage_output(spark, folder):
    good_rows = [
        (n, generate_text(n, 200), ["web", "books", None][n % 3]) for n in range(60)
    ]
    # Synthetic bad rows: spam, an exact duplicate of document 1 and a near-duplicate of document 2.
    bad_rows = [
        (100, "BUY!! " * 200),
        (101, generate_text(1, 200).replace(" ", "\t")),
        (102, generate_text(2, 199)),
    ]
    documents_df = add_conflicting_columns(
        corpus(
            spark, *good_rows, *bad_rows, good_rows[3], (None, generate_text(61, 200))
        )
    )
    results = collect_stage_results(spark, documents_df, folder)
    ids = {
        name: Counter(row.doc_id for row in stage_df.collect())
        for name, stage_df in results.items()
    }

    assert ids["quality"] == Counter([*range(60), 3, None, 101, 102])
    assert ids["exact_dedup"] == Counter([*range(60), None, 102])
    assert ids["near_dedup"] == Counter([*range(60), None])
    assert ids["mixing"] == ids["byte_bpe"] and ids["mixing"].total() in (91, 92)
    assert all(
        stage_df.dtypes == documents_df.dtypes
        for stage_df in list(results.values())[:-1]
    )


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, folder, name, apply):
    # These rows are all unlabelled, so the quality stage has no basis for rejecting any.
    edge_cases = [*make_edge_case_rows(), (1, LONG_TEXT, None)]
    actual = (
        apply(spark, add_conflicting_columns(corpus(spark, *edge_cases)), folder)
        .select("doc_id")
        .collect()
    )
    input_ids = Counter(row[0] for row in edge_cases)
    expected_by_stage = {
        "exact_dedup": input_ids - Counter([999, 1001]),
        "near_dedup": input_ids - Counter([1004]),
        "mixing": input_ids + input_ids - Counter([1]),
    }
    assert Counter(row.doc_id for row in actual) == expected_by_stage.get(
        name, input_ids
    )


def test_all_stages_handle_empty_input(spark, folder):
    assert all(
        stage_df.isEmpty()
        for stage_df in collect_stage_results(spark, corpus(spark), folder).values()
    )


def test_output_decodes_to_distinct_high_quality_documents(spark, tables, output):
    ranks = read_ranks(resolve_tokenizer_path(queries.TRAINING_VOCABULARY))
    decoded = dict(decode(corpus_pipeline.run(spark, tables, output), ranks).collect())
    assert set(os.listdir(output)) == set(dict(corpus_pipeline.STAGES))
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in stored(tables, "documents")
    }
    low_quality_ids = {
        row["doc_id"] for row in stored(tables, "labels") if row["quality"] == 0
    }
    assert decoded.items() <= texts.items() and len(set(decoded.values())) == len(
        decoded
    )
    assert (
        len(decoded) > len(texts) / 2
        and len(low_quality_ids & set(decoded)) <= len(low_quality_ids) / 20
    )
