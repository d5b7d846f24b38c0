"""Elias-Fano encoding of a non-decreasing sequence, using about 2 + log2(max / count) bits per value."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Set-bit positions are sampled at this interval so that a select scans only a few words.
SAMPLE_INTERVAL = 256

_HEADER = struct.Struct("<III")


@dataclass(frozen=True)
class EliasFano:
    """A sequence with each value's lowest ``low_width`` bits packed and its high bits unary-encoded.

    Value i sets bit ``(value >> low_width) + i`` of ``highs``, so its high bits can be recovered from
    the position of the i-th set bit.
    """

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of up to a billion unsigned 64-bit values."""
        values, count = values.astype(np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must never fall")
        low_width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low_bits = _unpack_bits(values)[:, :low_width]
        positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(64 * (positions.max(initial=0) // 64 + 1), bool)
        high_bits[positions] = True
        lows, highs = (
            np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits)
        )
        return cls(
            count,
            low_width,
            lows,
            highs.view("<u8"),
            positions[::SAMPLE_INTERVAL].astype("<u4"),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are {self.count} values")
        values = (self._set_bit_positions(indices) - indices).astype(np.uint64)
        for bit in reversed(range(self.low_width)):
            bit_offsets = indices * self.low_width + bit
            values = values << 1 | (
                self.lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1
            ).astype(np.uint64)
        return values

    def _set_bit_positions(self, indices: np.ndarray) -> np.ndarray:
        word_indices, skipped_bits = np.divmod(
            self.samples[indices // SAMPLE_INTERVAL], 64
        )
        words = self.highs[word_indices] >> skipped_bits << skipped_bits
        remaining = indices % SAMPLE_INTERVAL
        while len(active := np.flatnonzero(np.bitwise_count(words) <= remaining)):
            remaining[active] -= np.bitwise_count(words[active])
            word_indices[active] += 1
            words[active] = self.highs[word_indices[active]]
        bit_offsets = (
            _unpack_bits(words).cumsum(axis=1, dtype=np.uint8) <= remaining[:, None]
        ).sum(axis=1)
        return 64 * word_indices.astype(np.int64) + bit_offsets

    def to_bytes(self) -> bytes:
        """Serialise as a header (count, low width, number of high words) followed by lows, highs and samples."""
        header = _HEADER.pack(self.count, self.low_width, len(self.highs))
        return b"".join(
            [header, self.lows.tobytes(), self.highs.tobytes(), self.samples.tobytes()]
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialise a sequence from a stream in the ``to_bytes`` format."""
        count, low_width, n_words = _HEADER.unpack(stream.read(_HEADER.size))
        lows = np.frombuffer(stream.read(-(-count * low_width // 8)), np.uint8)
        highs = np.frombuffer(stream.read(8 * n_words), "<u8")
        samples = np.frombuffer(stream.read(4 * -(-count // SAMPLE_INTERVAL)), "<u4")
        return cls(count, low_width, lows, highs, samples)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
