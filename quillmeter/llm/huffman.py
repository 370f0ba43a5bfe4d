"""Length-limited canonical Huffman coding with independently decodable blocks.

A canonical code is fully determined by its code lengths. Limiting them bounds the size of the
lookup table, which maps the next `max_length` bits of a stream to a symbol and its code length.
"""

from functools import cached_property

import numpy as np

# A code plus its offset within its first byte (up to 7 bits) must fit in 32 bits.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal prefix code lengths, limited to `max_length` bits.

    Unused symbols get length zero. If only one symbol occurs, it gets one bit. Uses the
    package-merge algorithm of Larmore and Hirschberg.
    """
    used = np.flatnonzero(counts)
    if not 0 < max_length <= MAX_CODE_LENGTH or len(used) > 1 << max_length:
        raise ValueError(
            f"{len(used)} symbols cannot be coded with a limit of {max_length} bits"
        )
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels, packages = [], weights[:0]
    for _ in range(max_length):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(weights))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used) - 2, len(used))
    for is_symbol in reversed(levels):
        n_symbols = int(is_symbol[:n_selected].sum())
        lengths[used[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class CanonicalCode:
    """A canonical Huffman code, with codewords assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.max_length = int(lengths.max(initial=1))
        self._symbols = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        padding_bits = self.max_length - lengths[self._symbols].astype(np.int64)
        self._table_shares = 1 << padding_bits
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self._symbols] = (np.cumsum(self._table_shares) >> padding_bits) - 1

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode non-empty `symbols`, returning an MSB-first bitstream and block bit offsets."""
        lengths = self.lengths[symbols]
        if not lengths.all():
            raise ValueError("a symbol has no code")
        ends = np.cumsum(lengths, dtype=np.uint64)
        starts = ends - lengths
        # Align each code in a 64-bit window starting at the 32-bit word containing its first bit.
        aligned = self.codes[symbols] << (64 - lengths - (starts & 31))
        first_in_word = np.flatnonzero(np.diff(starts >> 5, prepend=np.uint64(1)))
        windows = np.append(
            np.bitwise_or.reduceat(aligned, first_in_word), np.uint64(0)
        )
        words = (windows >> 32) | (np.roll(windows, 1) & 0xFFFFFFFF)
        return (
            words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8],
            starts[::block_size],
        )

    def decode(
        self, bits: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode one row of `block_size` symbols from each bit offset.

        Blocks are independent, so decoding is vectorized across them, one symbol per iteration.
        Symbols past the end of the stream are undefined.
        """
        padded = bytes(bits) + bytes(block_size * MAX_CODE_LENGTH // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        entries = np.empty((block_size, len(positions)), np.uint32)
        for row in entries:
            lookahead = windows[positions >> 3] << (positions & 7).astype(np.uint32)
            self._table.take(lookahead >> (32 - self.max_length), out=row, mode="clip")
            positions += row & 31
        return entries.T >> 5

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping the next `max_length` bits to `symbol << 5 | code_length`."""
        entries = self._symbols.astype(np.uint32) << 5 | self.lengths[self._symbols]
        return np.repeat(entries, self._table_shares)
