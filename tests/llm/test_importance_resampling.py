import math
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.comparing import to_multiset, rows
from tests.llm.corpora import (
    LONG_TEXT,
    corpus,
    make_edge_case_rows,
    generate_text,
    stored,
    add_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.importance_resampling import (
    compute_sample_report,
    fit_filter,
    fit_log_ratios,
    resample,
)

GOOD_DOCS = [(n, generate_text(n)) for n in range(60)]
# Synthetic low-quality documents: all caps with excess punctuation, and keyword stuffing.
JUNK_DOCS = [(100 + n, generate_text(n).upper().replace(" ", "!! ")) for n in range(5)]
JUNK_DOCS += [
    (200 + n, " ".join(f"{word} " * 10 for word in generate_text(n, 8).split()))
    for n in range(5)
]


@pytest.fixture(scope="module")
def log_ratios(spark):
    return fit_log_ratios(
        corpus(spark, *GOOD_DOCS[:30]), corpus(spark, *GOOD_DOCS, *JUNK_DOCS)
    )


def test_weights_match_ngram_likelihood_ratio(spark):
    raw_docs = [(1, "a b, c"), (2, "a b a"), (3, "c ! b")]

    def extract_ngrams(text):
        tokens = text.replace(",", " ,").split()
        return [*tokens, *zip([None, *tokens], tokens)]

    target_counts, raw_counts = (
        Counter(g for _, t in docs for g in extract_ngrams(t))
        for docs in (raw_docs[:2], raw_docs)
    )
    target_fraction = target_counts.total() / raw_counts.total()
    ratios = {
        g: (target_counts[g] + 1) / (n * target_fraction + 1)
        for g, n in raw_counts.items()
    }
    normalizer = sum(ratios[g] * n for g, n in raw_counts.items()) / raw_counts.total()
    expected = {
        n: sum(math.log(ratios[g] / normalizer) for g in extract_ngrams(text))
        for n, text in raw_docs
    }

    fitted_log_ratios = fit_log_ratios(
        corpus(spark, *raw_docs[:2]), corpus(spark, *raw_docs), smoothing=1
    )
    actual = (
        compute_sample_report(corpus(spark, *raw_docs), fitted_log_ratios)
        .select("doc_id", "log_weight")
        .collect()
    )
    assert dict(actual) == pytest.approx(expected)


def test_samples_documents_in_proportion_to_weight(spark):
    docs_df = corpus(spark, *((n, "ab"[n % 2]) for n in range(20_000)))
    target_df = corpus(spark, *((n, "aab"[n % 3]) for n in range(9000)))
    report_pdf = compute_sample_report(
        docs_df, fit_log_ratios(target_df, docs_df), size=1000
    ).toPandas()
    odds = math.exp(report_pdf.log_weight.max() - report_pdf.log_weight.min())
    assert (
        list(report_pdf.sort_values("gumbel_key").kept)
        == [False] * 19_000 + [True] * 1000
    )
    assert (report_pdf[report_pdf.kept].doc_id % 2 == 0).mean() == pytest.approx(
        odds / (1 + odds), abs=0.04
    )


def test_drops_only_low_quality_rows_and_preserves_columns(spark, log_ratios):
    sampled_df = resample(
        add_conflicting_columns(
            corpus(spark, *GOOD_DOCS, *JUNK_DOCS, (None, JUNK_DOCS[0][1]))
        ),
        log_ratios,
    )
    assert rows(sampled_df) == rows(add_conflicting_columns(corpus(spark, *GOOD_DOCS)))


def test_single_rare_word_does_not_cause_rejection(spark, log_ratios):
    single_word_docs = [
        (300 + n, word) for n, word in enumerate(generate_text(999, 200).split())
    ]
    sampled_df = resample(corpus(spark, *single_word_docs, *JUNK_DOCS), log_ratios)
    assert rows(sampled_df, "doc_id", "text") == to_multiset(*single_word_docs)


def test_keeps_long_clean_document_despite_lowest_total_weight(spark, log_ratios):
    negative_log_ratios = np.where(log_ratios == log_ratios.min(), -1.0, -0.01)
    docs_df = corpus(spark, (1, generate_text(1, 20_000)), *JUNK_DOCS)
    report_pdf = (
        compute_sample_report(docs_df, negative_log_ratios)
        .toPandas()
        .set_index("doc_id")
    )
    assert (
        report_pdf.log_weight.idxmin() == 1
        and report_pdf.kept[1]
        and not report_pdf.kept.all()
    )


def test_edge_case_results_are_independent_of_partitioning(
    spark, log_ratios, several_partitions
):
    edge_cases = [
        *make_edge_case_rows(),
        (1, LONG_TEXT),
        (2, LONG_TEXT + JUNK_DOCS[0][1]),
    ]
    report_df = compute_sample_report(
        add_conflicting_columns(corpus(spark, *edge_cases)), log_ratios
    )
    assert rows(report_df) == rows(
        compute_sample_report(corpus(spark, *edge_cases, partitions=1), log_ratios)
    )
    assert rows(report_df, "rank") == to_multiset(
        *((n + 1,) for n in range(len(edge_cases)))
    )
    weights = dict(report_df.select("doc_id", "log_weight").collect())
    assert weights[1000] == weights[1001] == 0 and weights[2] < weights[1]


def test_empty_target_keeps_all_rows_and_empty_input_returns_no_rows(spark, log_ratios):
    docs_df = corpus(spark, *GOOD_DOCS, *JUNK_DOCS)
    zero_log_ratios = fit_log_ratios(corpus(spark), docs_df)
    assert not np.any(zero_log_ratios) and rows(
        resample(docs_df, zero_log_ratios)
    ) == rows(docs_df)
    assert resample(corpus(spark), log_ratios).collect() == []


def test_query_agrees_with_quality_labels(spark, tables):
    kept_by_id = dict(
        queries.quality_draw(spark, tables).select("doc_id", "kept").collect()
    )
    labels = [row for row in stored(tables, "labels") if row["quality"] is not None]
    assert len(kept_by_id) == len(stored(tables, "documents"))
    assert (
        np.mean([kept_by_id[row["doc_id"]] == row["quality"] for row in labels]) >= 0.98
    )


def test_sample_agrees_with_held_out_labels(spark, data_dir):
    docs_df = queries.read_table(spark, f"{data_dir}/sf0.01", "documents")
    labels_df = queries.read_table(spark, f"{data_dir}/sf0.01", "labels")
    report_df = compute_sample_report(
        docs_df,
        queries.fit_quality_log_ratios(docs_df, labels_df.where("doc_id % 4 > 0")),
    )
    holdout_pdf = report_df.join(
        labels_df.where("doc_id % 4 = 0 OR quality = 0"), "doc_id"
    ).toPandas()
    assert holdout_pdf[holdout_pdf.quality == 1].kept.mean() >= 0.98
    assert holdout_pdf[holdout_pdf.quality == 0].kept.mean() <= 0.02


def test_exact_duplicates_do_not_affect_target_or_raw_model(spark, log_ratios):
    target_df = corpus(spark, *GOOD_DOCS[:30], *[GOOD_DOCS[1]] * 10)
    raw_df = corpus(
        spark,
        *GOOD_DOCS,
        *JUNK_DOCS,
        *[(None, GOOD_DOCS[0][1])] * 30,
        *[JUNK_DOCS[0]] * 50,
    )
    assert np.array_equal(fit_log_ratios(target_df, raw_df), log_ratios)


def test_quality_filter_is_robust_to_duplicate_groups(spark, data_dir, tmp_path):
    texts = {
        row["doc_id"]: row["text"] for row in stored(f"{data_dir}/sf0.01", "documents")
    }
    quality = {
        row["doc_id"]: row["quality"] for row in stored(f"{data_dir}/sf0.01", "labels")
    }
    good_ids, junk_ids = (
        {n for n in texts if quality.get(n) == label} for label in (1, 0)
    )
    exact_dup_text, near_dup_text = [
        texts[n] for n in sorted(good_ids) if n % 4 and len(texts[n].split()) > 500
    ][:2]
    # Inject unlabelled synthetic rows: exact and near duplicates of high-quality texts, plus one
    # low-quality text repeated to make up a third of the corpus.
    words = near_dup_text.split(" ")
    near_duplicates = [
        " ".join(words[: 10 * n] + words[10 * n + 1 :]) for n in range(30)
    ]
    good_duplicates = dict(enumerate([exact_dup_text] * 30 + near_duplicates, 10**9))
    junk_duplicates = dict.fromkeys(
        range(-(len(texts) + len(good_duplicates)) // 2, 0), JUNK_DOCS[0][1] * 4
    )
    docs_df = corpus(spark, *(texts | good_duplicates | junk_duplicates).items())
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = queries.read_table(spark, f"{data_dir}/sf0.01", "labels")
    labels_df.where("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")

    sampled_ids = {
        row.doc_id
        for row in queries.quality_draw(spark, str(tmp_path)).collect()
        if row.kept
    }
    assert good_ids | good_duplicates.keys() <= sampled_ids
    assert not sampled_ids & (junk_ids | junk_duplicates.keys())
    stage_output_df = corpus_pipeline.keep_good_documents(spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in stage_output_df.collect()} == sampled_ids


def test_threshold_adapts_to_target_when_all_weights_shift(spark):
    # A large batch of synthetic low-quality documents with no duplicates.
    unique_junk_docs = [
        (1000 + n, generate_text(1000 + n, 400).upper()) for n in range(300)
    ]
    docs_df = corpus(
        spark,
        *((n, generate_text(n, 400)) for n in range(300, 600)),
        *JUNK_DOCS,
        *unique_junk_docs,
    )
    log_ratios, threshold = fit_filter(
        docs_df.where("doc_id BETWEEN 300 AND 449"), docs_df
    )
    assert threshold.per_ngram > 0
    sampled_df = resample(docs_df, log_ratios, bar=threshold)
    assert rows(sampled_df, "doc_id") == to_multiset(*((n,) for n in range(300, 600)))


def test_threshold_from_single_target_document_keeps_similar_documents(spark):
    docs_df = corpus(spark, *GOOD_DOCS, *JUNK_DOCS)
    log_ratios, threshold = fit_filter(corpus(spark, GOOD_DOCS[0]), docs_df)
    assert (
        compute_sample_report(docs_df, log_ratios, bar=threshold)
        .where("doc_id < 100 AND NOT kept")
        .isEmpty()
    )
