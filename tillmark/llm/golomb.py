"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding)."""

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode the deltas of a non-empty array of ascending, non-negative 64-bit `values`.

    A header byte stores the remainder bit width. It is followed by all remainders, then all
    quotients in unary, so that decoding of both sections can be vectorized. Uniformly distributed
    values take about log2(mean delta) + 1.5 bits each.
    """
    deltas = np.diff(values, prepend=0)
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    remainders = ((deltas[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        bytes([width])
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(encoded: bytes, count: int) -> np.ndarray:
    """Decode the output of `encode` back into the original `count` values."""
    width = encoded[0]
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=1))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) | remainders)
