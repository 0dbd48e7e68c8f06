"""Character n-grams of texts as small numbers, taken from code points."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

MIX, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x100000001B3)


def gram_numbers(text: str, sizes: Iterable[int], bits: int) -> np.ndarray:
    """The hashed n-grams of each size, repeats included, as numbers under 2**bits; a short text may have none."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    shift, found, rolled, length = np.uint64(64 - bits), [], points, 1
    for size in sorted(sizes):
        while length < size and len(rolled):
            rolled = rolled[:-1] * STEP + points[length:]
            length += 1
        found.append(rolled * MIX >> shift)
    return np.concatenate(found)
