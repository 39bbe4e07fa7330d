import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import to_multiset, rows
from tests.llm.corpora import (
    LONG_TEXT,
    assert_equals_sql,
    corpus,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tillroll.llm import hyperminhash, queries
from tillroll.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return a synthetic near-duplicate of the text with ``num_edits`` words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"typo{seed}x{index}"
    return " ".join(words)


def brute_force_near_duplicates(documents, shingle_size):
    shingles = {}
    for doc_id, text in documents:
        words = split_words(text)
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations([n for n in shingles if n is not None and shingles[n]], 2):
        if components[a] is not components[b] and 5 * len(
            shingles[a] & shingles[b]
        ) >= 4 * len(shingles[a] | shingles[b]):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingles[n]), min(components[n]), n == min(components[n]))
        for n, _ in documents
    ]


def make_sketch_pairs(
    num_shared, num_exclusive, num_pairs, mantissa_bits=hyperminhash.MANTISSA_BITS
):
    """Return sketches of random sets, where the sets at rows ``i`` and ``i + num_pairs`` overlap."""
    hashes = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_exclusive), dtype="u8"
    )
    sets = np.sort(np.vstack([hashes[:, num_exclusive:], hashes[:, :-num_exclusive]]))
    offsets = np.arange(2 * num_pairs + 1) * (num_shared + num_exclusive)
    return hyperminhash.sketch(sets.ravel(), offsets, mantissa_bits)


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int(f"{3:09b}" + "0001" + "1010000001" + "1" * 41, 2)
    [registers] = hyperminhash.sketch(
        np.array([min_hash, (4 << 55) - 1], "u8"), np.array([0, 2])
    )
    assert (
        registers[3] == (3 + 1) << 10 | 0b1010000001
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("shared, own", [(0, 5000), (4000, 2000), (80, 10)])
def test_jaccard_estimates_are_unbiased_despite_register_collisions(shared, own):
    registers = make_sketch_pairs(shared, own, 100, mantissa_bits=2)
    size = shared + own
    estimates = [
        hyperminhash.estimate_jaccard(left, size, right[None], np.array([size]), 2)[0]
        for left, right in zip(registers[:100], registers[100:])
    ]
    assert np.mean(estimates) == pytest.approx(shared / (shared + 2 * own), abs=0.007)


@pytest.mark.parametrize("own", [1, 10, 200])
def test_pairs_at_threshold_share_a_band(own):
    band_width = hyperminhash.choose_band_width(0.8, SimilarityConfig().miss_rate)
    keys = hyperminhash.compute_band_keys(
        make_sketch_pairs(8 * own, own, 2000), band_width
    )
    assert (keys[:2000] == keys[2000:]).any(axis=1).all()
    assert not (keys[:1000] == keys[1000:2000]).any()


def test_unrelated_small_sets_share_no_band():
    hashes = np.sort(
        np.random.default_rng(0).integers(2**64, size=(10_000, 4), dtype="u8")
    )
    keys = hyperminhash.compute_band_keys(
        hyperminhash.sketch(hashes.ravel(), np.arange(10_001) * 4), 8
    )
    assert np.diff(np.sort(keys, axis=None)).all()


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(words=2, block_shingles=6000)]
)
def test_components_near_threshold_match_brute_force(
    spark, likeness, several_partitions
):
    texts = [make_near_duplicate(generate_text(1, 150), n % 13, n) for n in range(150)]
    texts += [
        make_near_duplicate(generate_text(n // 2, 100), n % 2 * (n % 7), n)
        for n in range(10, 110)
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(n, 8 + n % 9)}"
        for n in range(200, 260)
    ]
    chain_words = generate_text(3, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    documents = list(zip(random.Random(0).sample(range(-50, 500), len(texts)), texts))
    result_df = find_near_duplicates(corpus(spark, *documents), likeness)
    assert rows(result_df) == to_multiset(
        *brute_force_near_duplicates(documents, likeness.words)
    )


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    edge_cases = [
        *make_edge_case_rows(),
        (1, "has no id"),
        (2, LONG_TEXT),
        (3, LONG_TEXT + "x"),
    ]
    edge_cases += [
        (4, LONG_TEXT + generate_text(4, 900)),
        (5, "a b c d e f"),
        (6, "A b c d e"),
        (7, "c d e f"),
    ]
    documents_df = add_conflicting_columns(corpus(spark, *edge_cases))
    expected = brute_force_near_duplicates(edge_cases, 2)
    assert [row[2] for row in expected[-7:]] == [1, 2, 2, 4, 5, 5, 7]
    assert rows(
        find_near_duplicates(documents_df, SimilarityConfig(words=2))
    ) == to_multiset(*expected)
    retained_df = corpus(
        spark,
        *(row for row, expected_row in zip(edge_cases, expected) if expected_row[3]),
    )
    assert rows(drop_near_duplicates(documents_df, SimilarityConfig(words=2))) == rows(
        add_conflicting_columns(retained_df)
    )


def test_rows_with_same_id_share_a_component(spark):
    documents = [
        (1, generate_text(1)),
        (2, generate_text(2)),
        (9, generate_text(1) + " x"),
        (9, generate_text(2) + " x"),
        (9, ""),
    ]
    result_df = find_near_duplicates(corpus(spark, *documents))
    assert rows(result_df, "doc_id", "component_id") == to_multiset(
        *((n, 1) for n, _ in documents)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark)).collect() == []


def test_query_matches_reference_sql(spark, tables):
    sql = queries.get_reference_sql("near_copies")
    assert_equals_sql(queries.near_copies(spark, tables), sql, tables, "documents")
