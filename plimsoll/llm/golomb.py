"""Golomb-Rice coding (power-of-two divisor) for sorted integers.

For n values uniformly distributed below u, each takes about log2(u / n) + 1.5 bits. The format is one
byte for the divisor's exponent, then the remainder of each delta in binary, then each quotient in unary.
"""

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative integers. Duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    bit_width = max(0, int(deltas.mean()).bit_length() - 1)
    remainders = np.empty((bit_width, len(deltas)), np.uint8)
    for bit in range(bit_width):
        remainders[bit] = (deltas >> bit) & 1
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        bytes([bit_width])
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(code: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers from the output of ``encode``."""
    bit_width = code[0]
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=1))
    deltas = (
        np.diff(np.flatnonzero(bits[bit_width * count :]), prepend=-1) - 1
    ) << bit_width
    for bit, plane in enumerate(bits[: bit_width * count].reshape(bit_width, count)):
        deltas |= plane.astype(np.int64) << bit
    return np.cumsum(deltas)
