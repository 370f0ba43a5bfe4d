"""NumPy and Arrow helpers for the work inside a task."""

import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose `sizes` add up to `limit` at most. A larger item stands alone."""
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield slice(first, last)
        first = last


def slice_texts(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Cut texts without nulls into runs of about `limit` bytes, which bounds a task's memory."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `values` between each two `bounds`, without copying them."""
    offsets = pa.array(bounds.astype(np.int64) * values.itemsize).cast(pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def expand_ranges(
    firsts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For all members of the half-open ranges: the number of its range, and the member."""
    sizes = ends - firsts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + (firsts - np.cumsum(sizes) + sizes)[owners]


def find_matching_indices(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a position in `wanted` and a position in `sorted_keys` with equal values."""
    return expand_ranges(
        np.searchsorted(sorted_keys, wanted, "left"),
        np.searchsorted(sorted_keys, wanted, "right"),
    )


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per 64-bit hash, lowest bit first."""
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """The reverse of `hash_bits`."""
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")


def lowercase_code_points(text: str, is_kept: Callable[[str], bool]) -> np.ndarray:
    """Per character of `text`: its lower-case code point if `is_kept`, and else zero."""
    return _build_lowercase_table(is_kept).take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )


@cache
def _build_lowercase_table(is_kept: Callable[[str], bool]) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    kept = list(filter(is_kept, map(chr, range(len(table)))))
    table[list(map(ord, kept))] = [ord(character.lower()[0]) for character in kept]
    return table
