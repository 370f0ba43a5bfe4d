"""Detect near-duplicates of benchmark items in texts using sliding-window SimHash.

1. For each distinct item size, slide a window of that size over the shingles. Prefix sums give
   each window's fingerprint in constant time.
2. Split the fingerprints into blocks. Two fingerprints within Hamming distance r have a block that
   differs in at most r // blocks bits, so one lookup per block finds every item within the radius.
3. Verify each candidate using the exact weighted Jaccard similarity of its shingles.

A window cannot match if the fraction of its weight from shingles that occur in any item is below
the similarity threshold. Such windows are not fingerprinted, which saves time without affecting
the results.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quillmeter.llm.arrays import (
    expand_ranges,
    unpack_bits,
    find_matching_indices,
    pack_bits,
)
from quillmeter.llm.shingles import Shingles, extract_word_shingles

BLOCKS = 8
SCREEN_BITS = 24
WINDOWS_AT_ONCE = 1 << 14
CANDIDATES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class MatchRule:
    """Criteria for treating a window as a near-duplicate of an item.

    At a similarity of 0.8, the expected Hamming distance is about 10 bits, and it exceeds 15 in
    1 out of 40 cases.
    """

    shingle_words: int = 5
    radius: int = 15
    min_similarity: float = 0.8


class Match(NamedTuple):
    """A word range [`start_word`, `end_word`) in the text at index `text` that matches `item`."""

    text: int
    item: int
    start_word: int
    end_word: int
    similarity: float


class WindowIndex:
    """Index of item fingerprints by size and block. Items with no shingles are excluded."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self.rule = rule
        self._shingles = extract_word_shingles(items, rule.shingle_words)
        self._bounds = np.searchsorted(self._shingles.texts, np.arange(len(items) + 1))
        self._screen = np.zeros(1 << SCREEN_BITS, bool)
        self._screen[self._shingles.hashes >> (64 - SCREEN_BITS)] = True
        vote_totals = [
            _weighted_bit_votes(self._of_item(item)).sum(axis=0)
            for item in range(len(items))
        ]
        self._prints = pack_bits(np.array(vote_totals) > 0)
        sizes = np.diff(self._bounds)
        self._by_size = {
            int(size): self._block_table(np.flatnonzero(sizes == size))
            for size in np.unique(sizes[sizes > 0])
        }

    def search(self, texts: Sequence[str]) -> list[Match]:
        """Return the best match for each matching (text, item) pair, keeping the first on ties."""
        shingles = self._near_known(
            extract_word_shingles(texts, self.rule.shingle_words)
        )
        overlap = max(self._by_size, default=0)
        best_matches: dict[tuple[int, int], Match] = {}
        for offset in range(0, len(shingles.hashes), WINDOWS_AT_ONCE):
            chunk = shingles.take(slice(offset, offset + WINDOWS_AT_ONCE + overlap))
            for match in self._matches(chunk):
                if (
                    match.similarity
                    > best_matches.setdefault(match[:2], match).similarity
                ):
                    best_matches[match[:2]] = match
        return sorted(best_matches.values())

    def within_radius(
        self, fingerprints: np.ndarray, size: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (fingerprint index, item) pairs within the radius, for items of `size` shingles."""
        keys, items, item_count = self._by_size[size]
        batch_size = CANDIDATES_AT_ONCE // item_count + 1
        for offset in range(0, len(fingerprints), batch_size):
            probes, entries = find_matching_indices(
                keys, _block_keys(fingerprints[offset : offset + batch_size]).ravel()
            )
            windows = offset + probes // BLOCKS
            candidates = items[entries]
            in_radius = (
                np.bitwise_count(fingerprints[windows] ^ self._prints[candidates])
                <= self.rule.radius
            )
            yield from sorted(
                set(zip(windows[in_radius].tolist(), candidates[in_radius].tolist()))
            )

    def _of_item(self, item: int) -> Shingles:
        return self._shingles.take(slice(*self._bounds[item : item + 2]))

    def _block_table(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a sorted key-to-item lookup of all block variants within the per-block radius."""
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= self.rule.radius // BLOCKS
        )
        keys = (
            _block_keys(self._prints[items])[:, :, None] ^ flip_masks.astype(np.int16)
        ).ravel()
        order = np.argsort(keys)
        return (
            keys[order],
            items[order // (BLOCKS * len(flip_masks))].astype(np.int32),
            len(items),
        )

    def _may_be_known(self, shingles: Shingles) -> np.ndarray:
        return self._screen[shingles.hashes >> (64 - SCREEN_BITS)]

    def _near_known(self, shingles: Shingles) -> Shingles:
        """Keep the shingles that can share a window with one that passes the hash prefilter."""
        hits = np.flatnonzero(self._may_be_known(shingles))
        max_size = max(self._by_size, default=0)
        ends = np.minimum(hits + max_size, len(shingles.hashes))
        starts = np.maximum(hits - max_size + 1, np.append(0, ends)[:-1])
        return shingles.take(expand_ranges(starts, ends)[1])

    def _matches(self, shingles: Shingles) -> Iterator[Match]:
        min_similarity = self.rule.min_similarity
        margin_sums = _prefix_sums(
            shingles.weights * (self._may_be_known(shingles) - min_similarity)
        )
        segment_ids = _prefix_sums(
            (np.diff(shingles.places) != 1) | (np.diff(shingles.texts) != 0)
        )
        vote_sums = _prefix_sums(_weighted_bit_votes(shingles))
        for size in self._by_size:
            starts = np.flatnonzero(margin_sums[size:] - margin_sums[:-size] > -1e-3)
            starts = starts[segment_ids[starts] == segment_ids[starts + size - 1]]
            fingerprints = pack_bits(vote_sums[starts + size] > vote_sums[starts])
            for window_index, item in self.within_radius(fingerprints, size):
                window = shingles.take(
                    slice(starts[window_index], starts[window_index] + size)
                )
                if (
                    similarity := weighted_jaccard(window, self._of_item(item))
                ) >= min_similarity:
                    start = int(window.places[0])
                    end = start + size + self.rule.shingle_words - 1
                    yield Match(int(window.texts[0]), item, start, end, similarity)


def weighted_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the intersection weight of two shingle multisets divided by their union weight."""
    bags = [
        Counter(zip(bag.hashes.tolist(), bag.weights.tolist())) for bag in (left, right)
    ]
    intersection_weight = sum(
        weight * count for (_, weight), count in (bags[0] & bags[1]).items()
    )
    return intersection_weight / int(
        left.weights.sum() + right.weights.sum() - intersection_weight
    )


def _weighted_bit_votes(shingles: Shingles) -> np.ndarray:
    """Return SimHash votes per shingle and bit: +weight if the hash bit is set, else -weight."""
    signs = 2 * unpack_bits(shingles.hashes).astype(np.int32) - 1
    return signs * shingles.weights[:, None].astype(np.int32)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums along the first axis, with a leading row of zeros."""
    sums = np.cumsum(values, axis=0)
    return np.concatenate([np.zeros((1, *sums.shape[1:]), sums.dtype), sums])


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return one lookup key per fingerprint byte, encoding the byte's value and position."""
    return fingerprints.view(np.uint8).reshape(-1, BLOCKS) + 256 * np.arange(
        BLOCKS, dtype=np.int16
    )
