"""Detect toxic sentences with a model trained only on document-level labels.

This is multiple-instance learning. A logistic model scores each sentence from its features (*cues*):
whole words and word prefixes, which match variants of an insult. Sentence scores are combined with
a noisy-OR, so a document is toxic if any sentence is, and the weights are fitted to the document
labels. Weights are non-negative and a sentence with no features scores zero, so document length
alone neither dilutes nor inflates the score.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, log

from tillroll.llm.selection import sample_labelled_documents
from tillroll.llm.texts import (
    WORD_NO_PUNCT_BYTE_CLASSES,
    Tokens,
    map_texts,
    sizes_to_offsets,
    map_text_partitions,
    unpack_binary,
    sanitised_text,
)
from tillroll.workspace import stage

_PREFIX_LENGTHS = (3, 4, 5, 6)
_MAX_FEATURE_LENGTH = 32

_SCORES_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)

# Adam hyperparameters: learning rate, beta1, beta2 and number of steps.
_STEP = 0.2
_MOMENTUM = 0.8
_MEMORY = 0.9
_STEPS = 300

# Ramp up the penalty over this many steps. Without warm-up, the weights would stay at zero.
_WARMUP_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights, sentence-level bias and noisy-OR leak (the score of a text with no features).

    A feature ending in a space matches a whole word; any other matches a word prefix.
    """

    weights: Mapping[str, float]
    bias: float
    leak: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 20_000,
    penalty: float = 6.0,
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Spark counts all features, selects the
    ``max_features`` most associated with toxicity and encodes each document as per-sentence feature
    lists. Only these are collected to the driver for fitting. ``penalty`` shrinks most weights to
    zero, with stronger regularisation for features that have less evidence.

    Null ids and labels are skipped, and examples are deduplicated. Unless both classes are present,
    the model has no features and predicts a constant score.
    """
    sample = sample_labelled_documents(documents, labels, max_examples)
    examples = sample.select(
        sanitised_text(), (col("label") == 1).alias("toxic")
    ).distinct()
    examples = stage(examples, "examples")
    num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
    selected = (
        _select_toxic_features(examples, num_toxic, num_examples, max_features)
        if 0 < num_toxic < num_examples
        else []
    )
    if not len(selected):
        return ToxicityModel({}, 0.0, (num_toxic + 0.5) / (num_examples + 1))
    features = selected["cue"].combine_chunks().cast(pa.large_string())

    def build_bags(texts: pa.Array) -> dict[str, pa.Array]:
        matches = _CuedSentences.of(texts, features)
        sentences = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(matches.sentence)), matches.cue
        )
        return {"sentences": _group_by_text(matches.text, len(texts), sentences)}

    bags = map_texts(
        examples, build_bags, "sentences array<array<int>>", keep=["toxic"]
    )
    bag_counts = (
        bags.groupBy("toxic", "sentences").count().orderBy("toxic", "sentences")
    )
    weights, bias, leak = _fit_noisy_or(
        bag_counts.toArrow(), penalty / selected["evidence"].to_numpy()
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        dict(zip(features.take(nonzero).to_pylist(), weights[nonzero].tolist())),
        bias,
        leak,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and the ``offending`` sentence spans.

    Sentences scoring at least ``sentence_threshold`` are reported with ``start`` and ``end`` offsets
    in code points. A sentence ends at a newline or at the whitespace after one of ``.!?``.

    Rows are scored independently and without truncation, including duplicates and null ids. Null
    or empty text scores ``model.leak``. Empty input returns no rows. Other columns are ignored.
    """
    features = pa.array(list(model.weights), pa.large_string())
    weights = np.array(list(model.weights.values()))

    def score_block(texts: pa.Array) -> dict[str, pa.Array]:
        matches = _CuedSentences.of(texts, features)
        logits = model.bias + np.bincount(matches.sentence, weights[matches.cue])
        log_prob_clean = np.log1p(-model.leak) - np.bincount(
            matches.text, _softplus(logits), len(texts)
        )
        scores = _sigmoid(logits)
        flagged = np.flatnonzero(scores >= sentence_threshold)
        start, end = _to_code_point_offsets(
            texts, matches.text[flagged], matches.bounds[:, flagged]
        )
        spans = pa.StructArray.from_arrays(
            [start, end, scores[flagged]], ["start", "end", "score"]
        )
        offending = _group_by_text(matches.text[flagged], len(texts), spans)
        return {"score": -np.expm1(log_prob_clean), "offending": offending}

    return map_texts(documents, score_block, _SCORES_SCHEMA)


@dataclass(frozen=True)
class _CuedSentences:
    """The sentences in a block that match at least one feature.

    ``text`` (text index) and ``bounds`` (rows of start and end byte offsets) have one entry per
    sentence. ``sentence`` and ``cue`` hold the indices of each distinct (sentence, feature) pair.
    """

    text: np.ndarray
    bounds: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, features: pa.Array) -> "_CuedSentences":
        tokens = Tokens.of(texts, WORD_NO_PUNCT_BYTE_CLASSES)
        word_features = (
            pc.index_in(_extract_prefix_features(tokens.vocabulary), features)
            .fill_null(-1)
            .to_numpy()
        )
        word_features = word_features.reshape(len(_PREFIX_LENGTHS) + 1, -1)
        matched_tokens = np.flatnonzero((word_features >= 0).any(axis=0)[tokens.codes])
        token_features = word_features[:, tokens.codes[matched_tokens]]

        data, text_offsets = unpack_binary(texts)
        boundaries = _find_sentence_boundaries(data, text_offsets)
        sentence_idx = (
            np.searchsorted(boundaries, tokens.starts[matched_tokens], "right") - 1
        )
        pairs = _sorted_unique(
            (sentence_idx << 32 | token_features)[token_features >= 0]
        )
        sentences, sentence_idx = np.unique(pairs >> 32, return_inverse=True)
        bounds = np.stack([boundaries[sentences], boundaries[sentences + 1]])
        text_idx = np.searchsorted(text_offsets, bounds[0], "right") - 1
        return cls(text_idx, bounds, sentence_idx, pairs.astype(np.int32))


def _extract_prefix_features(vocabulary: pa.Array) -> pa.Array:
    """Return the prefixes of each normalised word, ordered by prefix length and then by word."""
    stripped = pc.replace_substring_regex(
        vocabulary.cast(pa.large_string()), r"\pP|\pZ", ""
    )
    words = pc.binary_join_element_wise(
        pc.utf8_lower(stripped), *pa.array([" ", ""], stripped.type)
    )
    lengths = (*_PREFIX_LENGTHS, _MAX_FEATURE_LENGTH)
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(words, 0, length) for length in lengths]
    )


def _find_sentence_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_boundary = np.concatenate([[True], data == ord("\n")])
    is_boundary[2:] |= is_terminator[:-1] & (data[1:] <= ord(" "))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_code_point_offsets(
    texts: pa.Array, text_idx: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Convert byte positions in a block to code point offsets within the given texts."""
    data, offsets = unpack_binary(texts)
    continuation_idx = np.flatnonzero(data >> 6 == 0b10)
    continuation_counts = np.searchsorted(
        continuation_idx, positions
    ) - np.searchsorted(continuation_idx, offsets[text_idx])
    return (positions - offsets[text_idx] - continuation_counts).astype(np.int32)


def _group_by_text(text_idx: np.ndarray, num_texts: int, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_idx, minlength=num_texts)), values
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _select_toxic_features(
    examples: DataFrame, num_toxic: int, num_examples: int, limit: int
) -> pa.Table:
    """Select the top features by ``evidence`` among those at least twice as common in toxic texts."""
    schema = "cue string, texts bigint, hits bigint"
    partial_counts = map_text_partitions(
        examples, _count_features, schema, beside=["toxic"]
    )
    counts = (
        partial_counts.groupBy("cue").sum("texts", "hits").toDF("cue", "texts", "hits")
    )
    toxic_freq = col("hits")
    doc_freq = col("texts")
    candidates = counts.filter(
        (toxic_freq >= 2)
        & (
            toxic_freq / num_toxic
            >= 2 * (doc_freq - toxic_freq) / (num_examples - num_toxic)
        )
    )
    evidence = (
        toxic_freq * log(toxic_freq / doc_freq * (num_examples / num_toxic))
    ).alias("evidence")
    return (
        candidates.select("cue", evidence)
        .orderBy(desc("evidence"), "cue")
        .limit(limit)
        .toArrow()
    )


def _count_features(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        tokens = Tokens.of(block["text"], WORD_NO_PUNCT_BYTE_CLASSES)
        features = _extract_prefix_features(tokens.vocabulary).dictionary_encode()
        word_features = features.indices.to_numpy().reshape(
            len(_PREFIX_LENGTHS) + 1, -1
        )
        pairs = _sorted_unique(tokens.owners() << 32 | word_features[:, tokens.codes])
        feature_idx, is_toxic = (
            pairs.astype(np.int32),
            np.asarray(block["toxic"])[pairs >> 32],
        )
        doc_freq, toxic_freq = (
            np.bincount(idx, minlength=len(features.dictionary))
            for idx in (feature_idx, feature_idx[is_toxic])
        )
        yield pa.record_batch(
            {
                "cue": features.dictionary.cast("string"),
                "texts": doc_freq,
                "hits": toxic_freq,
            }
        )


def _fit_noisy_or(
    bags: pa.Table, penalties: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit the weights, bias and leak by minimising log loss plus ``sum(penalty * log(1 + weight))``.

    A document is non-toxic with probability ``exp(-rate)``, where ``rate`` is the sum of the
    softplus of the leak logit and of each sentence logit.
    """
    num_features = len(penalties)
    is_toxic = np.asarray(bags["toxic"])
    sample_weights = np.asarray(bags["count"])
    sentences = bags["sentences"].combine_chunks()
    bag_idx = sentences.value_parent_indices().to_numpy()
    sentence_idx = sentences.flatten().value_parent_indices().to_numpy()
    feature_idx = sentences.flatten().flatten().to_numpy()

    def compute_gradient(
        weights: np.ndarray, bias: float, leak_logit: float
    ) -> np.ndarray:
        logits = bias + np.bincount(sentence_idx, weights[feature_idx])
        rate = _softplus(leak_logit) + np.bincount(
            bag_idx, _softplus(logits), len(bags)
        )
        grad_rate = sample_weights * np.where(
            is_toxic, np.exp(-rate) / np.expm1(-rate), 1.0
        )
        grad_logits = grad_rate[bag_idx] * _sigmoid(logits)
        grad_weights = np.bincount(feature_idx, grad_logits[sentence_idx], num_features)
        return np.append(
            grad_weights, [grad_logits.sum(), grad_rate.sum() * _sigmoid(leak_logit)]
        )

    params = np.append(np.zeros(num_features), [-5.0, -5.0])
    lower_bounds = np.append(np.zeros(num_features), [-12.0, -12.0])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[:num_features], *params[num_features:])
        grad[:num_features] += (
            min(step / _WARMUP_STEPS, 1) * penalties / (1 + params[:num_features])
        )
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _MEMORY) * (grad**2 - second_moment)
        params = np.maximum(
            params - _STEP * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    return params[:num_features], float(params[-2]), float(_sigmoid(params[-1]))


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
