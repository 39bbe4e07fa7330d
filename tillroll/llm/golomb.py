"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

Deltas between consecutive values are divided by about 0.69 times the mean delta, the optimal
divisor for uniformly random values. The output stores all remainders in binary, followed by all
quotients in unary; separating them allows vectorized NumPy operations. Each value takes about
``log2(upper_bound / count) + 1.5`` bits.
"""

import math

import numpy as np


def encode(values: np.ndarray, upper_bound: int) -> bytes:
    """Encode ascending integers in the range ``[0, upper_bound)``."""
    bit_width = _remainder_bits(len(values), upper_bound)
    deltas = np.diff(values, prepend=0)
    remainders = (deltas[:, None] >> np.arange(bit_width)) & 1
    stop_bit_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.bincount(stop_bit_positions)
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(encoded: bytes, count: int, upper_bound: int) -> np.ndarray:
    """Decode ``count`` integers. ``upper_bound`` must match the value passed to :func:`encode`."""
    bit_width = _remainder_bits(count, upper_bound)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)


def _remainder_bits(count: int, upper_bound: int) -> int:
    return max(0, round(math.log2(math.log(2) * upper_bound / max(count, 1))))
