"""Vectorized byte-level BPE that applies each merge once per batch of texts, not once per word.

Each task splits megabytes of text into words and stores the distinct words as linked lists of
bytes. An inverted index maps each mergeable token pair to the positions where it occurs. Merges
are then applied in rank order, each at all of its positions at once, and only the pairs adjacent
to a merged token are re-indexed. No text is shuffled.
"""

import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.llm.texts import (
    LARGE_BLOCK_BYTES,
    limit_arrow_batch_size,
    map_texts,
    sizes_to_offsets,
    pack_binary,
    slice_by_size,
    unpack_binary,
)
from tillroll.llm.vocabularies import SPLIT_PATTERN, WordSplitter

_IDS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class Merges:
    """BPE merge table: the ids of the 256 bytes and the id pair that forms each longer token.

    ``pairs`` holds sorted ``left * stride + right`` keys; ``ranks`` holds each pair's merged id.
    The id ``stride - 1`` is reserved and never assigned to a token.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    stride: int

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Merges":
        """Build the merge table. Fails if a token cannot be formed by lower-ranked merges."""
        stride = max(ranks.values()) + 2
        rank_by_pair = {}
        for token, rank in ranks.items():
            if len(token) > 1:
                left, right = _find_last_merge(token, ranks)
                rank_by_pair[ranks[left] * stride + ranks[right]] = rank
        # A sentinel larger than every pair key keeps binary search results in bounds.
        rank_by_pair[stride * stride] = 0
        pairs = sorted(rank_by_pair)
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merged_ids = np.array(
            [rank_by_pair[pair] for pair in pairs], np.min_scalar_type(stride)
        )
        return cls(byte_ids, np.array(pairs), merged_ids, stride)


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document, returning the ``keep`` columns and the token ``ids``.

    Each match of ``pattern`` is encoded independently. There are no special tokens. When identical
    pairs overlap, the leftmost is merged first.

    Every row is encoded without truncation, including duplicates and rows with null ids. A null or
    empty text produces no tokens. Empty input returns no rows. Other columns are ignored.
    """
    merges = Merges.of(ranks)
    splitter = WordSplitter(pattern)

    def encode_block(texts: pa.Array) -> dict[str, pa.Array]:
        word_to_code: dict[str, int] = defaultdict(count().__next__)
        codes, text_offsets = array("i"), [0]
        for words in splitter.split(texts):
            codes.extend(map(word_to_code.__getitem__, words))
            text_offsets.append(len(codes))
        encoded = apply_merges(pa.array(list(word_to_code), pa.string()), merges).take(
            np.asarray(codes)
        )
        return {
            "ids": pa.ListArray.from_arrays(
                encoded.offsets.take(text_offsets), encoded.values
            )
        }

    return map_texts(documents, encode_block, "ids array<int>", keep, LARGE_BLOCK_BYTES)


def decode(
    encoded: DataFrame, ranks: Mapping[bytes, int], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode token ``ids`` to bytes, returning the ``keep`` columns and ``decoded``.

    Null lists, null ids and out-of-vocabulary ids decode to empty bytes.
    """
    token_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(token_by_id) + 1
    tokens = pa.array([token_by_id.get(rank, b"") for rank in range(unknown_id + 1)])
    keep_cols = [name for name in keep if name != "decoded"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for rows in slice_by_size(lengths, _IDS_PER_BLOCK):
                ids = batch["ids"][rows].flatten().fill_null(unknown_id).to_numpy()
                data, offsets = unpack_binary(
                    tokens.take(np.minimum(ids.astype(np.uint64), unknown_id))
                )
                decoded = pack_binary(
                    data, offsets[sizes_to_offsets(lengths[rows])]
                ).cast(pa.binary())
                yield batch[rows].select(keep_cols).append_column("decoded", decoded)

    schema = encoded.select(*keep_cols, lit(b"").alias("decoded")).schema
    return (
        limit_arrow_batch_size(encoded)
        .select(*dict.fromkeys([*keep_cols, "ids"]))
        .mapInArrow(decode_batches, schema)
    )


def apply_merges(words: pa.Array, merges: Merges) -> pa.ListArray:
    """Apply the merges in rank order and return the token ids of each word."""
    data, offsets = unpack_binary(words)
    # A sentinel position with no token is the neighbour at both ends of every word.
    sentinel, empty_id = len(data), merges.stride - 1
    token_ids = np.append(merges.byte_ids[data], empty_id)
    prev_pos = np.arange(-1, sentinel)
    next_pos = np.arange(1, sentinel + 2)
    prev_pos[offsets], next_pos[offsets - 1] = sentinel, sentinel

    def get_pair_keys(positions: np.ndarray) -> np.ndarray:
        return token_ids[positions] * merges.stride + token_ids[next_pos[positions]]

    index = _PairIndex(merges)
    index.add(np.arange(sentinel), get_pair_keys(np.arange(sentinel)))
    for rank, pair, candidates in index.by_rank():
        merge_pos = candidates[get_pair_keys(candidates) == pair]
        if pair // merges.stride == pair % merges.stride:
            merge_pos = _drop_overlapping_pairs(merge_pos, next_pos)
        token_ids[merge_pos], token_ids[next_pos[merge_pos]] = rank, empty_id
        next_pos[merge_pos] = next_pos[next_pos[merge_pos]]
        prev_pos[next_pos[merge_pos]] = merge_pos
        affected_pos = np.concatenate([prev_pos[merge_pos], merge_pos])
        index.add(affected_pos, get_pair_keys(affected_pos))

    has_token = token_ids != empty_id
    return pa.ListArray.from_arrays(
        sizes_to_offsets(has_token)[offsets], token_ids[has_token].astype(np.int32)
    )


class _PairIndex:
    """Inverted index from each mergeable pair to its positions, which may be stale."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._positions: dict[int, list[np.ndarray]] = {}
        self._due: list[tuple[int, int]] = []

    def add(self, positions: np.ndarray, pairs: np.ndarray) -> None:
        """Index the pair at each position, skipping pairs that have no merge."""
        slots = self._merges.pairs.searchsorted(pairs)
        mergeable = np.flatnonzero(self._merges.pairs[slots] == pairs)
        if not len(mergeable):
            return
        ranks = self._merges.ranks[slots[mergeable]]
        order = ranks.argsort(kind="stable")
        mergeable, ranks = mergeable[order], ranks[order]
        positions = positions[mergeable]
        boundaries = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        for start, stop in pairwise([0, *boundaries, len(mergeable)]):
            pair = pairs.item(mergeable[start])
            if pair not in self._positions:
                heapq.heappush(self._due, (ranks.item(start), pair))
            self._positions.setdefault(pair, []).append(positions[start:stop])

    def by_rank(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Pop and yield ``(rank, pair, positions)``, lowest rank first, until the index is empty."""
        while self._due:
            rank, pair = heapq.heappop(self._due)
            yield rank, pair, np.concatenate(self._positions.pop(pair))


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of a repeated token, starting from the left."""
    positions = np.unique(positions)
    indices = np.arange(len(positions))
    is_run_start = next_pos[np.roll(positions, 1)] != positions
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the two parts of a token that remain after applying lower-ranked merges."""
    parts = [token[i : i + 1] for i in range(len(token))]
    token_rank = ranks[token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        i = pair_ranks.index(min(pair_ranks))
        if pair_ranks[i] >= token_rank:
            raise ValueError(f"no merges of lower rank make the token {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts
