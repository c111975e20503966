"""Simple-8b coding of integers below 2**60, vectorised with numpy.

A 64-bit word holds a selector in its top four bits and as many equally wide
values as fit the other sixty.  Values are coded in blocks of ``BLOCK``; the
place of each block's first word is stored, so blocks can be decoded alone and
all together.  The escape selector holds one value of any width.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS) - 1


def _choices(values: np.ndarray) -> np.ndarray:
    """For each place of each block, the selector that packs most values from there."""
    exponents = values.astype(np.float64).view(np.int64) >> 52
    bits = np.maximum(exponents - 1022, 0).astype(np.uint8)  # rounding up to the next power of two only widens a value
    choice = np.full((len(values), BLOCK), ESCAPE, dtype=np.uint8)
    widest, reach = bits, 1
    for selector in range(ESCAPE - 1, -1, -1):
        count = int(COUNTS[selector])
        step = count - reach
        widest = np.maximum(widest[:, :widest.shape[1] - step], widest[:, step:])
        reach = count
        choice -= widest[:, :BLOCK] <= WIDTHS[selector]  # what fits a selector fits all with fewer values
    return choice


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and, for each block, the place of its first word (plus the end)."""
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros((blocks, BLOCK + int(COUNTS[0])), dtype=np.uint64)
    sizes = np.minimum(BLOCK, len(values) - BLOCK * np.arange(blocks))
    padded[:, :BLOCK][np.arange(BLOCK) < sizes[:, None]] = values
    choice, flat = _choices(padded), padded.ravel()
    at = np.zeros(blocks, dtype=np.int64)
    steps, alive = [], np.arange(blocks)
    while len(alive):
        chosen = choice[alive, at[alive]]
        words = chosen.astype(np.uint64) << np.uint64(60)
        for selector in np.unique(chosen):
            own = np.flatnonzero(chosen == selector)
            places, packed = alive[own] * padded.shape[1] + at[alive[own]], np.zeros(len(own), dtype=np.uint64)
            for k in range(COUNTS[selector]):
                packed |= flat[places + k] << np.uint64(k * WIDTHS[selector])
            words[own] |= packed
        steps.append((alive, words))
        at[alive] += COUNTS[chosen]
        alive = alive[at[alive] < sizes[alive]]
    if not steps:
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    lanes = np.concatenate([s[0] for s in steps])
    order = np.argsort(lanes, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(lanes, minlength=blocks))])
    return np.concatenate([s[1] for s in steps])[order], offsets


def decode(words: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` values of all blocks."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(COUNTS[selectors])])
    block = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = ends[:-1] - ends[offsets[:-1]][block]
    starts = block * BLOCK + inside
    out = np.zeros((len(offsets) - 1) * BLOCK + int(COUNTS[0]), dtype=np.uint64)
    for selector in np.unique(selectors):
        own, mask = np.flatnonzero(selectors == selector), np.uint64((1 << int(WIDTHS[selector])) - 1)
        packed, first, room = words[own], starts[own], BLOCK - inside[own]
        for k in range(COUNTS[selector]):
            if k >= room.min(initial=BLOCK):  # what follows a block's last value is padding
                packed, first, room = packed[room > k], first[room > k], room[room > k]
            out[first + k] = (packed >> np.uint64(k * WIDTHS[selector])) & mask
    return out[:size]
