"""Compute the marginal likelihood of a text under a unigram subword language model.

The model samples pieces independently until it emits the end token. All segmentations of a text
form a lattice, and the forward algorithm sums their probabilities in log space (Kudo, "Subword
Regularization", 2018).

Texts are split into words, and each word is ASCII-lowercased and prefixed with one space. Pieces
never cross word boundaries, so a text's lattice factorises into per-word lattices, and each
distinct word is processed only once per block of texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import (
    LARGE_BLOCK_BYTES,
    WORD_BYTE_CLASSES,
    Tokens,
    map_texts,
    slice_by_size,
    unpack_binary,
)
from tillroll.llm.word_counts import END_TOKEN, score_add_one

# Probability that a text ends after a piece. Vocabulary files do not provide this.
_END_PROBABILITY = 1e-3

# Batch size for lattice construction, in bytes of input words.
_LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class SubwordModel:
    """A vocabulary of distinct ``pieces`` and their natural-log probabilities.

    The first piece is ``END_TOKEN``. The vocabulary includes all 256 single bytes, so every text
    has a non-zero probability.
    """

    pieces: Sequence[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "SubwordModel":
        """Build a model by normalising log weights. Missing single bytes get the minimum score."""
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        log_probs = np.array(list(scores.values()), np.float64)
        log_probs += math.log1p(-_END_PROBABILITY) - np.logaddexp.reduce(log_probs)
        return cls(
            [END_TOKEN, *scores], np.append(math.log(_END_PROBABILITY), log_probs)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "SubwordModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram models store log probabilities. BPE models store only integer ranks, which are
        converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(processor.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log(1 + np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            piece.replace("▁", " ").encode() for piece in processor.id_to_piece(ids)
        )
        return cls.from_scores(dict(zip(pieces, scores.tolist())))


def fit_piece_probabilities(
    model: SubwordModel,
    word_counts: DataFrame,
    iterations: int = 2,
    prior_pieces: float = 1000.0,
) -> SubwordModel:
    """Fit piece probabilities to a corpus by expectation maximisation, with a fixed vocabulary.

    ``word_counts`` comes from :func:`word_counts.count_words` and is used in full. ``model`` is
    both the initial estimate and a prior worth ``prior_pieces`` pseudo-counts. An empty corpus
    leaves the model unchanged.
    """
    prior_counts = prior_pieces * np.exp(model.log_probabilities)
    trie = _Trie.of(model.pieces)
    for _ in range(iterations):
        piece_counts = prior_counts + _compute_expected_counts(
            trie, model.log_probabilities, word_counts
        )
        model = replace(
            model, log_probabilities=np.log(piece_counts / piece_counts.sum())
        )
    return model


def score_texts(
    documents: DataFrame, model: SubwordModel, baseline: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the text's log10 probability including the end token.

    Passing word counts as ``baseline`` adds the columns of :func:`word_counts.score_add_one`.

    Rows are scored independently and without truncation, including duplicates and null ids. Null
    or empty text is scored as the end token alone. Empty input returns no rows. Other columns are
    ignored.
    """
    trie = _Trie.of(model.pieces)
    log_probs = model.log_probabilities

    def compute_log_likelihood(tokens: Tokens) -> np.ndarray:
        word_log_probs = np.empty(len(tokens.vocabulary))
        for word_slice, lattice in _iter_lattices(tokens.vocabulary, trie):
            word_log_probs[word_slice] = lattice.forward(log_probs)[lattice.finals]
        return (tokens.sums(word_log_probs[tokens.codes]) + log_probs[0]) / math.log(10)

    def score_block(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "score": compute_log_likelihood(
                Tokens.of(pc.ascii_lower(texts), WORD_BYTE_CLASSES)
            )
        }

    if baseline is not None:
        return score_add_one(documents, baseline, score=compute_log_likelihood)
    return map_texts(
        documents, score_block, "score double", block_bytes=LARGE_BLOCK_BYTES
    )


@dataclass(frozen=True)
class _Trie:
    """A byte trie of the reversed pieces.

    ``steps[i]`` is the transition into node ``i + 1``, encoded as ``parent * 256 + byte``. Node 0
    is the root. ``piece`` holds each node's piece id, or 0 for non-terminal nodes.
    """

    steps: pd.Index
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "_Trie":
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_ids = np.zeros(len(transitions) + 1, np.int32)
        piece_ids[terminal_nodes] = np.arange(len(pieces))
        return cls(pd.Index(list(transitions)), piece_ids)


@dataclass(frozen=True)
class _Lattice:
    """Lattices for a batch of words, with a node per byte boundary and an edge per matching piece.

    Edges are sorted by the offset of ``target`` within its word, then by word. Each slice in
    ``levels`` selects the edges at one offset. ``finals`` holds each word's final node.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    levels: list[slice]
    finals: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, trie: _Trie) -> "_Lattice":
        data, offsets = unpack_binary(words)
        node_counts = np.diff(offsets) + 2
        finals = np.cumsum(node_counts) - 1
        depth = np.arange(node_counts.sum()) - np.repeat(
            finals - node_counts + 1, node_counts
        )
        prev_byte = np.full(len(depth), ord(" "), np.uint8)
        prev_byte[depth > 1] = data

        target = np.flatnonzero(depth)
        source = target
        state = np.zeros_like(target)
        edges = []
        while len(target):
            state = trie.steps.get_indexer(state * 256 + prev_byte[source]) + 1
            source, piece = source - 1, trie.piece[state]
            matched = np.flatnonzero(piece > 0)
            edges.append((source[matched], target[matched], piece[matched]))
            active = np.flatnonzero((state > 0) & (depth[source] > 0))
            source = source[active]
            target = target[active]
            state = state[active]

        source, target, piece = map(np.concatenate, zip(*edges))
        order = np.argsort(target, kind="stable")
        level = depth[target[order]].astype(np.min_scalar_type(node_counts.max()))
        order = order[np.argsort(level, kind="stable")]
        levels = [
            slice(*bounds)
            for bounds in pairwise(np.cumsum(np.bincount(level)).tolist())
        ]
        return cls(source[order], target[order], piece[order], levels, finals)

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability over all paths from the start of its word."""
        log_alpha = np.zeros(self.finals[-1] + 1)
        edge_log_probs = log_probs[self.piece]
        is_group_start = np.diff(self.target, prepend=-1) != 0
        for level in self.levels:
            group_starts = np.flatnonzero(is_group_start[level])
            path_log_probs = log_alpha[self.source[level]] + edge_log_probs[level]
            log_alpha[self.target[level][group_starts]] = np.logaddexp.reduceat(
                path_log_probs, group_starts
            )
        return log_alpha

    def uses(self, log_probs: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``word_counts``."""
        log_alpha = self.forward(log_probs)
        edge_counts = np.exp(
            log_alpha[self.source] + log_probs[self.piece] - log_alpha[self.target]
        )
        node_visits = np.zeros_like(log_alpha)
        node_visits[self.finals] = word_counts
        for level in reversed(self.levels):
            edge_counts[level] *= node_visits[self.target[level]]
            node_visits[self.source[level]] += edge_counts[level]
        return np.bincount(self.piece, edge_counts, len(log_probs))


def _iter_lattices(words: pa.Array, trie: _Trie) -> Iterator[tuple[slice, _Lattice]]:
    for word_slice in slice_by_size(pc.binary_length(words).to_numpy(), _LATTICE_BYTES):
        yield word_slice, _Lattice.of(words[word_slice], trie)


def _compute_expected_counts(
    trie: _Trie, log_probs: np.ndarray, word_counts: DataFrame
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            is_end = pc.equal(batch["word"], END_TOKEN)
            piece_counts[0] += batch["count"].filter(is_end).to_numpy().sum()
            words = batch.filter(pc.invert(is_end))
            for word_slice, lattice in _iter_lattices(words["word"], trie):
                piece_counts += lattice.uses(
                    log_probs, words["count"][word_slice].to_numpy()
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_counts = word_counts.mapInArrow(run_e_step, "piece bigint, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_probs)
    )
