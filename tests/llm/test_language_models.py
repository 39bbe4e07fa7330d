import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    corpus,
    make_edge_case_rows,
    generate_text,
    stored,
    add_conflicting_columns,
    split_words,
)
from tillroll.llm import queries
from tillroll.llm.subword_lattice import (
    SubwordModel,
    fit_piece_probabilities,
    score_texts,
)
from tillroll.llm.vocabularies import resolve_tokenizer_path
from tillroll.llm.word_counts import END_TOKEN, count_words, score_add_one

PIECES = [" ", "a", "b", " a", "ab", "ba", "aba", " abab", "é", "aé"]
MODEL = SubwordModel.from_scores(
    {piece.encode(): -0.3 * n for n, piece in enumerate(PIECES)}
)
PIECE_PROBABILITIES = dict(zip(MODEL.pieces, np.exp(MODEL.log_probabilities)))


@cache
def segmentations(text: bytes) -> list[list[bytes]]:
    prefixes = [
        text[:n] for n in range(1, len(text) + 1) if text[:n] in PIECE_PROBABILITIES
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(text[len(prefix) :])
    ] or [[END_TOKEN]]


def paths(text):
    """Return every subword segmentation of the text with its probability."""
    encoded = "".join(f" {word}" for word in split_words(text)).encode()
    return [
        (path, math.prod(map(PIECE_PROBABILITIES.get, path)))
        for path in segmentations(encoded)
    ]


def reference_add_one_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts
        )
        yield len(token_counts), sum(c > 0 for c in token_counts), total, score


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def test_score_sums_over_all_segmentations(spark):
    texts = ["a", "ABab aba", " baba\n\nab ", "aéÉ?", "ababababab", "", None]
    actual = collect_sorted_by_id(score_texts(corpus(spark, *enumerate(texts)), MODEL))
    expected = [math.log10(sum(prob for _, prob in paths(text))) for text in texts]
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-12)


def test_fit_weights_piece_counts_by_path_probability(spark):
    texts = ["abab ba", "abab", "aé", None]
    piece_counts = Counter(
        {piece: 2 * prob for piece, prob in PIECE_PROBABILITIES.items()}
    )
    for text_paths in map(paths, texts):
        for path, prob in text_paths:
            for piece in path:
                piece_counts[piece] += prob / sum(prob for _, prob in text_paths)
    fitted_model = fit_piece_probabilities(
        MODEL, count_words(corpus(spark, *enumerate(texts))), 1, prior_pieces=2
    )
    expected = [piece_counts[piece] / piece_counts.total() for piece in MODEL.pieces]
    assert np.exp(fitted_model.log_probabilities) == pytest.approx(expected, rel=1e-9)


def test_fit_improves_score_on_unseen_in_domain_text(spark):
    base_model = SubwordModel.from_sentencepiece(
        resolve_tokenizer_path(queries.SUBWORD_VOCABULARY)
    )
    fitted_model = fit_piece_probabilities(
        base_model,
        count_words(corpus(spark, *((n, generate_text(n)) for n in range(50)))),
    )
    # Reverse the first text to get gibberish of the same length.
    unseen_df = corpus(spark, (1, generate_text(99)), (2, generate_text(99)[::-1]))
    (before, _), (after, gibberish) = (
        collect_sorted_by_id(score_texts(unseen_df, m))
        for m in (base_model, fitted_model)
    )
    assert max(before.score, gibberish.score) < after.score < 0
    assert np.exp(fitted_model.log_probabilities).sum() == pytest.approx(1)


def test_edge_case_rows_get_finite_subword_scores(spark):
    line = LONG_TEXT.splitlines()[0]
    documents_df = add_conflicting_columns(
        corpus(spark, (1, line), (2, LONG_TEXT), *make_edge_case_rows())
    )
    line_score, repeated_score, *edge_case_scores = (
        row.score for row in collect_sorted_by_id(score_texts(documents_df, MODEL))
    )
    end_score = math.log10(PIECE_PROBABILITIES[END_TOKEN])
    assert repeated_score - end_score == pytest.approx(
        LONG_TEXT.count("\n") * (line_score - end_score)
    )
    assert len(edge_case_scores) == len(make_edge_case_rows()) and all(
        -math.inf < score < 0 for score in edge_case_scores
    )


@pytest.mark.parametrize("max_common_words", [1, 100, 10**6])
def test_add_one_scores_are_independent_of_max_common_words(spark, max_common_words):
    documents = [
        *((n, generate_text(n)) for n in range(20)),
        (20, LONG_TEXT),
        *make_edge_case_rows(),
    ]
    train_rows = documents[:10] + make_edge_case_rows()[:6]
    counts_df = count_words(add_conflicting_columns(corpus(spark, *train_rows)))
    scored_df = score_add_one(
        add_conflicting_columns(corpus(spark, *documents)),
        counts_df,
        max_common_words=max_common_words,
    )
    texts = [
        text for _, text in sorted(documents, key=lambda row: (row[0] is None, row[0]))
    ]
    expected = reference_add_one_scores([text for _, text in train_rows], texts)
    np.testing.assert_allclose(
        [row[1:] for row in collect_sorted_by_id(scored_df)], list(expected), rtol=1e-9
    )


def test_empty_tables(spark):
    empty_counts_df = count_words(corpus(spark))
    assert fit_piece_probabilities(
        MODEL, empty_counts_df
    ).log_probabilities == pytest.approx(MODEL.log_probabilities)
    assert score_add_one(corpus(spark, (1, "a b")), empty_counts_df).collect() == [
        (1, 3, 0, 0, 0.0)
    ]
    assert score_add_one(corpus(spark), empty_counts_df).collect() == []
    assert score_texts(corpus(spark), MODEL).collect() == []


def test_query_excludes_held_out_documents_from_training(spark, tables):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in stored(tables, "documents")
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in documents]
    train_texts = [
        text for (_, text), is_held_out in zip(documents, held_out) if not is_held_out
    ]
    actual = collect_sorted_by_id(queries.text_likelihoods(spark, tables))
    expected = reference_add_one_scores(train_texts, [text for _, text in documents])
    assert [row.held_out for row in actual] == held_out
    np.testing.assert_allclose([row[2:6] for row in actual], list(expected), rtol=1e-9)
    assert all(-math.inf < row.score < 0 for row in actual)
