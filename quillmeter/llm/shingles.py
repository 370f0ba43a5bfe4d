"""Vectorized extraction of hashed, weighted word shingles from batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from quillmeter.llm.arrays import expand_ranges, lowercase_code_points

MAX_WORD_WEIGHT = 16

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# The shifts and multipliers of the SplitMix64 finalizer.
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class Shingles(NamedTuple):
    """Parallel arrays of each shingle's hash, weight, text index and word offset in that text."""

    hashes: np.ndarray
    weights: np.ndarray
    texts: np.ndarray
    places: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Shingles":
        return Shingles(*(values[indexer] for values in self))


def extract_word_shingles(texts: Sequence[str], width: int) -> Shingles:
    """Extract all shingles of `width` consecutive words from each text, in order.

    Words are lowercased alphanumeric runs. Shingles are weighted by character count, since longer
    words are rarer and better identify a passage's source.
    """
    code_points = lowercase_code_points(" ".join(["", *texts, ""]), str.isalnum)
    boundaries = np.flatnonzero(np.diff(code_points != 0)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    # Compute a polynomial hash over the whole text, then divide out each word's offset so that
    # word hashes are position-independent.
    sums = np.add.reduceat(code_points * _powers(_BASE, len(code_points)), starts)
    word_hashes = _mix_hashes(sums * _powers(_BASE_INVERSE, len(code_points))[starts])
    word_weights = np.minimum(ends - starts, MAX_WORD_WEIGHT)

    count = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    weights = np.zeros(count, np.int64)
    for offset in range(width):
        hashes = hashes * _BASE + word_hashes[offset : offset + count]
        weights += word_weights[offset : offset + count]
    text_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    text_idx, valid_idx = expand_ranges(
        text_offsets[:-1], np.maximum(text_offsets[:-1], text_offsets[1:] - width + 1)
    )
    return Shingles(
        _mix_hashes(hashes[valid_idx]),
        weights[valid_idx],
        text_idx,
        valid_idx - text_offsets[text_idx],
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _HASH_MIX_STEPS:
        values = (values ^ (values >> shift)) * multiplier
    return values
