"""Elias-Fano encoding of a non-decreasing sequence, with a select index (Vigna, WSDM 2013).

For n values up to u, the lowest log2(u / n) bits of each are stored verbatim. The i-th value also sets the bit at
position (high part + i) in a bit vector. This takes at most 3 + log2(u / n) bits per value, plus an eighth of a bit
for the select samples.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

# Value count, low bits per value, and number of 64-bit words in the high bit vector.
_HEADER_FORMAT = "<IBI"
_SAMPLE_INTERVAL = 256


@dataclass(frozen=True)
class EliasFano:
    """`count` values encoded as packed `lows`, bit vector `highs` and `samples` (positions of every 256th set bit)."""

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a possibly empty array of non-decreasing unsigned 64-bit integers."""
        values, count = values.astype(np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        low_bits = max(
            (int(values.max(initial=0)) // max(count, 1)).bit_length() - 1, 0
        )
        lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & 1).astype(
            bool
        )
        positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        highs = np.zeros((positions.max(initial=0) // 64 + 1) * 64, bool)
        highs[positions] = True
        lows, highs = (np.packbits(bits, bitorder="little") for bits in (lows, highs))
        return cls(
            count,
            low_bits,
            lows,
            highs.view("<u8"),
            positions[::_SAMPLE_INTERVAL].astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize the output of `to_bytes` from a stream."""
        count, low_bits, num_words = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        lows = np.frombuffer(stream.read(-(-count * low_bits // 8)), np.uint8)
        highs = np.frombuffer(stream.read(8 * num_words), "<u8")
        samples = np.frombuffer(stream.read(4 * -(-count // _SAMPLE_INTERVAL)), "<u4")
        return cls(count, low_bits, lows, highs, samples)

    def to_bytes(self) -> bytes:
        """Serialize the header and the three arrays in little-endian order."""
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are {self.count} values")
        positions = indices[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.lows[positions // 8] >> positions % 8 & 1).astype(np.uint64)
        low = (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1)
        return (self._set_bit(indices) - indices).astype(
            np.uint64
        ) << self.low_bits | low

    def _set_bit(self, indices: np.ndarray) -> np.ndarray:
        """Find the position of the n-th set bit, starting at the preceding sample and skipping words by popcount."""
        word_indices, bit_offsets = np.divmod(
            self.samples[indices // _SAMPLE_INTERVAL], 64
        )
        words = self.highs[word_indices] >> bit_offsets << bit_offsets
        to_skip = indices % _SAMPLE_INTERVAL
        while len(pending := np.flatnonzero(np.bitwise_count(words) <= to_skip)):
            to_skip[pending] -= np.bitwise_count(words[pending])
            word_indices[pending] += 1
            words[pending] = self.highs[word_indices[pending]]
        bit_ranks = (
            np.unpackbits(words.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .cumsum(axis=1)
        )
        return word_indices.astype(np.int64) * 64 + (bit_ranks <= to_skip[:, None]).sum(
            axis=1
        )
