"""Elias-Fano coding of monotone integer sequences, read in numpy batches.

Each value is split in low bits, stored packed, and a high part, stored as the
gaps of a bit vector: a one for each value, a zero for each step of the high
part.  n values below u take about n * (2 + log2(u / n)) bits.
"""

from __future__ import annotations

import numpy as np

_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)
#: _PLACE[b, k] is the position of the (k+1)-th one in byte b.
_PLACE = np.array([[([i for i in range(8) if b >> i & 1] + [0] * 8)[k] for k in range(8)]
                   for b in range(256)], dtype=np.uint8)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays ``low``, ``high`` and ``rank`` (ones before each byte of ``high``), and ``bits``."""
    values = np.asarray(values, dtype=np.int64)
    n = len(values)
    bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
    positions = (values >> bits) + np.arange(n)
    high = np.zeros(int(positions[-1]) + 1 if n else 0, dtype=np.uint8)
    high[positions] = 1
    low = ((values[:, None] >> np.arange(bits)) & 1).astype(np.uint8)
    high = np.packbits(high, bitorder="little")
    return {"bits": np.array([bits]), "low": np.append(np.packbits(low, bitorder="little"),
                                                       np.zeros(8, np.uint8)),
            "high": high, "rank": np.cumsum(_ONES[high], dtype=np.int64) - _ONES[high]}


def get(code: dict[str, np.ndarray], index: np.ndarray) -> np.ndarray:
    """The values at ``index``."""
    byte = np.searchsorted(code["rank"], index, side="right") - 1
    place = byte * 8 + _PLACE[code["high"][byte], index - code["rank"][byte]]
    bits = int(code["bits"][0])
    low = np.zeros(len(index), dtype=np.int64)
    at = index * bits
    for i in range(bits):
        low |= ((code["low"][(at + i) >> 3] >> ((at + i) & 7)).astype(np.int64) & 1) << i
    return ((place - index) << bits) | low
