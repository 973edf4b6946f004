"""Golomb-Rice code of sorted distinct 64-bit numbers.

Gaps between evenly spread sorted numbers follow a geometric distribution,
for which this code is near the entropy: about 2 bits over the logarithm of
the mean gap. The unary quotients and the fixed-width remainders are kept in
two streams, so both decode without a loop over the numbers.
"""

from __future__ import annotations

import numpy as np


def encode(numbers: np.ndarray) -> tuple[int, bytes, bytes]:
    """Remainder width, quotients and remainders of sorted distinct uint64 numbers."""
    if not len(numbers):
        return 0, b"", b""
    gaps = np.diff(numbers, prepend=np.uint64(0))
    mean = int(numbers[-1]) // len(numbers)
    width = max(0, int(mean * 0.69).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(numbers), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    places = np.arange(width - 1, -1, -1, dtype=np.uint64)
    remainders = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return width, np.packbits(unary).tobytes(), np.packbits(remainders).tobytes()


def decode(count: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    if not count:
        return np.zeros(0, np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)) == 0)[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * width).reshape(count, width)
    for k in range(width):
        gaps += bits[:, k].astype(np.uint64) << np.uint64(width - 1 - k)
    return np.cumsum(gaps, dtype=np.uint64)
