"""Elias-Fano encoding of a non-decreasing sequence, with random access.

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits of each value are bit-packed. The high
bits are unary-encoded in a single bit vector: the value at index ``i`` sets bit ``high + i``. This
takes about ``2 + log2(u / n)`` bits per value, within one bit of the theoretical minimum. Value
``i`` is decoded with a *select* query, which locates the ``i``-th set bit.
"""

import struct
from dataclasses import dataclass

import numpy as np

# Select first locates a block of the bit vector, using a 32-bit count of the set bits before each.
BLOCK_BYTES = 64

# Header fields: value count, block count, low bits per value.
_HEADER_FORMAT = "<IIB"

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNTS = _BITS_OF_BYTE.sum(axis=1, dtype=np.int16)
_SELECT_IN_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of fewer than 2**32 unsigned 64-bit values."""

    count: int
    low_width: int
    ones_before: np.ndarray
    high_blocks: np.ndarray
    low_bits: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode the values, which must be sorted in non-decreasing order."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )[:, :low_width]
        n_blocks = ((max_value >> low_width) + count) // (8 * BLOCK_BYTES) + 1
        high = np.zeros((n_blocks, 8 * BLOCK_BYTES), bool)
        high.flat[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        ] = True
        popcounts = high.sum(axis=1)
        return cls(
            count,
            low_width,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
            np.packbits(high, axis=1, bitorder="little"),
            np.packbits(low, bitorder="little"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Load the output of `to_bytes` as a zero-copy view, without decoding the values."""
        count, n_blocks, width = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        ones_before, high, low = np.split(
            body, [4 * n_blocks, (4 + BLOCK_BYTES) * n_blocks]
        )
        return cls(
            count,
            width,
            ones_before.view("<u4"),
            high.reshape(n_blocks, BLOCK_BYTES),
            low,
        )

    def to_bytes(self) -> bytes:
        """Serialise the header, select index, high bits and low bits, in that order."""
        header = struct.pack(
            _HEADER_FORMAT, self.count, len(self.ones_before), self.low_width
        )
        parts = (self.ones_before, self.high_blocks, self.low_bits)
        return header + b"".join(part.tobytes() for part in parts)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions without decoding any others."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.count)).any():
            raise IndexError(f"there are only {self.count} values")
        high = (self._select(positions) - positions).astype(np.uint64)
        shifts = np.arange(self.low_width)
        bit_offsets = positions[:, None] * self.low_width + shifts
        bits = _BITS_OF_BYTE[self.low_bits[bit_offsets // 8], bit_offsets % 8].astype(
            np.uint64
        )
        return high << np.uint64(self.low_width) | (
            bits << shifts.astype(np.uint64)
        ).sum(axis=1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given zero-based `ranks`."""
        block = np.searchsorted(self.ones_before, ranks.astype("<u4"), side="right") - 1
        ranks = ranks - self.ones_before[block]
        counts = _BYTE_POPCOUNTS[self.high_blocks[block]]
        skipped = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
        byte = skipped.sum(axis=1)
        bit = _SELECT_IN_BYTE[
            self.high_blocks[block, byte], ranks - (counts * skipped).sum(axis=1)
        ]
        return 8 * (block * BLOCK_BYTES + byte) + bit
