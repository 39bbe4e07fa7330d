"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash", 2017).

The top bits of a shingle's hash select one of 512 buckets. The sketch compresses each bucket's
minimum hash into a 16-bit *register*: the leading zero count and the ten mantissa bits after the
first set bit. Two sets match in a register with probability close to their Jaccard similarity.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.texts import (
    WORD_BYTE_CLASSES,
    Tokens,
    sizes_to_offsets,
    splitmix64_mix,
)

BUCKET_BITS = 9
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used after the bucket bits; a double represents them exactly.
_VALUE_BITS = 52

# Two disjoint sets of equal size collide in a register with this probability times 2^-mantissa_bits.
_COLLISION_CONSTANT = 0.1699

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    tokens = Tokens.of(pc.ascii_lower(texts), WORD_BYTE_CLASSES)
    counts = tokens.counts()
    positions = np.arange(len(tokens.codes))
    tokens_remaining = np.repeat(tokens.offsets[1:], counts) - positions
    hashes = np.concatenate([tokens.hashes(), np.zeros(shingle_size, np.uint64)])
    shingles = np.zeros(len(positions), np.uint64)
    for shift in range(shingle_size):
        shingles *= _ODD_MULTIPLIER
        shingles += hashes[shift : shift + len(positions)] * (shift < tokens_remaining)
    is_shingle_start = tokens_remaining >= np.repeat(
        np.minimum(counts, shingle_size), counts
    )
    shingles = splitmix64_mix(shingles[is_shingle_start])
    offsets = sizes_to_offsets(is_shingle_start)[tokens.offsets]

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], sizes_to_offsets(is_new)[offsets]


def sketch(
    shingles: np.ndarray, offsets: np.ndarray, mantissa_bits: int = MANTISSA_BITS
) -> np.ndarray:
    """Compute a row of registers for each sorted shingle set; 0 marks an empty bucket."""
    num_sets = len(offsets) - 1
    row_indices = np.repeat(np.arange(num_sets), np.diff(offsets))
    register_indices = row_indices * NUM_BUCKETS + (
        shingles >> (64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1) != 0)
    values = (shingles[min_indices] << BUCKET_BITS) >> (64 - _VALUE_BITS) | 1
    fraction, exponent = np.frexp(values.astype(np.float64))
    leading_zeros = _VALUE_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << mantissa_bits)).astype(np.int32)
    registers = np.zeros(num_sets * NUM_BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        leading_zeros + 1
    ) << mantissa_bits | mantissa
    return registers.reshape(num_sets, NUM_BUCKETS)


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate at ``similarity`` within ``miss_rate``."""
    widths = range(1, NUM_BUCKETS + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (NUM_BUCKETS // w) <= miss_rate),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute a 64-bit LSH key per band of ``band_width`` registers for each sketch."""
    densified = _densify(registers)
    num_bands = NUM_BUCKETS // band_width
    keys = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (len(densified), 1))
    for i in range(band_width):
        keys = splitmix64_mix(keys) ^ densified[:, i * num_bands : (i + 1) * num_bands]
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own random probe order.

    All sets use the same probe orders, so copied registers match as often as the others
    (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Each value
    is tagged with its source bucket; otherwise small sets would collide across entire bands.
    """
    random_bits = splitmix64_mix(
        np.arange(1, NUM_BUCKETS * NUM_BUCKETS + 1, dtype=np.uint64)
    )
    priority = (random_bits >> 32).astype(np.uint32).reshape(NUM_BUCKETS, NUM_BUCKETS)
    np.fill_diagonal(priority, 0)
    # Pack the source bucket into the low bits so the minimum priority also identifies its bucket.
    packed_priority = (
        priority << BUCKET_BITS | np.arange(NUM_BUCKETS, dtype=np.uint32)[:, None]
    )
    densified = registers.astype(np.uint32)
    for row in densified:
        if len(non_empty := np.flatnonzero(row)):
            source_buckets = packed_priority[non_empty].min(axis=0) & (NUM_BUCKETS - 1)
            row[:] = row[source_buckets] << BUCKET_BITS | source_buckets
    return densified


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
    mantissa_bits: int = MANTISSA_BITS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query's estimated Jaccard similarity to each candidate and the bucket counts used.

    Short registers can collide by chance, most often for disjoint sets of equal size, so the
    expected number of collisions is subtracted. All sets must be non-empty.
    """
    query_mask = query != 0
    candidate_masks = candidates != 0
    num_both = _count_true_per_row(candidate_masks & query_mask)
    num_either = _count_true_per_row(candidate_masks | query_mask)
    num_matches = _count_true_per_row((candidates == query) & query_mask)
    union_size = (query_size + candidate_sizes) / (1 + num_matches / num_either)
    # A collision requires a minimum hash unique to one set and a nearby hash in the other set.
    query_only = np.maximum(union_size - candidate_sizes, 0)
    candidate_only = np.maximum(union_size - query_size, 0)
    size_factor = (
        (query_only * candidate_sizes + candidate_only * query_size)
        / np.maximum(query_only + candidate_only, 1)
        / union_size
    )
    collision_prob = size_factor * 2 * _COLLISION_CONSTANT / 2**mantissa_bits
    expected_collisions = (
        (num_both - num_matches) * collision_prob / (1 - collision_prob)
    )
    return (num_matches - expected_collisions) / num_either, num_either


def _count_true_per_row(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(mask.view(np.uint64)).sum(axis=1, dtype=np.int64)
