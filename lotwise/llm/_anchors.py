"""Content-chosen anchors over bytes: the positions from which repeats are ranked."""

from __future__ import annotations

import numpy as np

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_POSITION_BITS = np.uint64(22)
_GRAM = 8


def anchor_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray, window: int):
    """Group string starts by their anchor.

    ``data`` holds several texts back to back (below 4 MB); ``starts`` and
    ``ends`` bound, inclusively, runs of positions at which a string may
    start.  The anchor of a start is the position of the smallest 8-byte hash
    among the ``window`` positions from it on, the leftmost on ties, so equal
    strings longer than ``window`` + 8 bytes have anchors at equal distances.
    Returns (first start, last start, anchor) of each run of starts that share
    an anchor.
    """
    empty = np.empty(0, np.int64)
    if len(starts) == 0:
        return empty, empty, empty
    raw = data + bytes(_GRAM)
    grams = np.ndarray(shape=(len(data),), dtype="<u8", buffer=raw, strides=(1,)) * _A
    grams ^= grams >> np.uint64(29)
    grams *= _B
    grams >>= _POSITION_BITS
    grams <<= _POSITION_BITS
    grams |= np.arange(len(data), dtype=np.uint64)
    lowest, span = grams, 1
    while span < window:
        step = min(span, window - span)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest
        span += step
    lengths = ends - starts + 1
    total = int(lengths.sum())
    offsets = np.cumsum(lengths) - lengths
    position = np.arange(total) + np.repeat(starts - offsets, lengths)
    anchor = (lowest[position] & np.uint64((1 << 22) - 1)).astype(np.int64)
    new = np.ones(total, bool)
    new[1:] = (anchor[1:] != anchor[:-1])
    new[offsets] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], total) - 1
    return position[first], position[last], anchor[first]
