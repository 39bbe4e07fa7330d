import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from tests.comparing import to_multiset, rows
from tests.llm.corpora import (
    LONG_TEXT,
    corpus,
    make_edge_case_rows,
    stored,
    add_conflicting_columns,
)
from tillroll.llm import queries
from tillroll.llm.byte_bpe import Merges, decode, encode, apply_merges
from tillroll.llm.vocabularies import SPLIT_PATTERN, read_ranks, resolve_tokenizer_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.TRAINING_VOCABULARY))


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_merges_apply_by_rank_then_left_to_right_within_words():
    merges = Merges.of(
        SINGLE_BYTE_RANKS
        | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259, b"abab": 260}
    )
    token_ids = apply_merges(
        pa.array(["abc", "aaa", "a", "", "aaaaaaa", "ababab"]), merges
    ).to_pylist()
    assert token_ids == [[97, 256], [258, 97], [97], [], [259, 258, 97], [260, 257]]


def test_rejects_vocabulary_with_invalid_merges():
    with pytest.raises(ValueError, match="abc"):
        Merges.of(SINGLE_BYTE_RANKS | {b"abc": 256, b"ab": 257})


@pytest.mark.parametrize("name", [queries.TRAINING_VOCABULARY, queries.SCAN_VOCABULARY])
def test_encode_matches_tiktoken_on_random_token_sequences(spark, name):
    ranks = read_ranks(resolve_tokenizer_path(name))
    fragments = [
        *ranks,
        *[b" ", b"\n", b"\r\n", b"'s", b"aaa", b"<|endoftext|>", b"\x1c"] * 2000,
    ]
    samples = (b"".join(random.Random(n).choices(fragments, k=100)) for n in range(300))
    texts = [sample.decode(errors="ignore") for sample in samples]
    encoded_df = encode(corpus(spark, *enumerate(texts)), ranks)
    assert rows(encoded_df) == to_multiset(
        *enumerate(map(make_reference_encoder(ranks), texts))
    )


def test_encode_matches_tiktoken_on_every_code_point(spark, ranks):
    # The preceding character's class determines whether the contraction is a separate pre-token.
    probes = [
        f"{chr(code)}'s" for code in range(0x110000) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(probes[offset : offset + 1000])
        for offset in range(0, len(probes), 1000)
    ]
    result = encode(corpus(spark, *enumerate(texts), partitions=6), ranks).toArrow()
    reference_encoder = make_reference_encoder(ranks)
    assert sorted(result["doc_id"].to_pylist()) == list(range(len(texts)))
    for doc_id, ids in zip(result["doc_id"].to_pylist(), result["ids"].to_numpy()):
        assert ids.tolist() == reference_encoder(texts[doc_id])


def test_edge_case_rows_round_trip(spark, ranks):
    edge_cases = [*make_edge_case_rows(), (1, LONG_TEXT + "the end")]
    reference_encoder = make_reference_encoder(ranks)
    encoded_df = encode(add_conflicting_columns(corpus(spark, *edge_cases)), ranks)
    assert rows(encoded_df) == to_multiset(
        *((doc_id, reference_encoder(text or "")) for doc_id, text in edge_cases)
    )
    decoded_df = decode(encoded_df, ranks).selectExpr("doc_id", "string(decoded)")
    assert rows(decoded_df) == to_multiset(
        *((doc_id, text or "") for doc_id, text in edge_cases)
    )
    assert decode(encode(corpus(spark), ranks), ranks).collect() == []


def test_decode_skips_null_and_unknown_token_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None, 0), (2, [97, None, -1, 999, 255], 0)],
        "doc_id int, ids array<int>, decoded int",
    )
    assert sorted(decode(encoded_df, SINGLE_BYTE_RANKS).collect()) == [
        (1, b""),
        (2, b"a\xff"),
    ]


def test_query_matches_tiktoken(spark, tables, ranks):
    reference_encoder = make_reference_encoder(ranks)

    def make_expected_row(row):
        ids = reference_encoder(row["text"] or "")
        hash_inputs = (",".join(map(str, ids)), row["text"] or "")
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in hash_inputs),
        )

    result_df = queries.token_round_trip(spark, tables)
    assert rows(result_df) == to_multiset(
        *map(make_expected_row, stored(tables, "documents"))
    )
