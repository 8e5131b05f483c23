"""Elias-Fano encoding of a non-decreasing sequence, with a select index for random access."""

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256

# Little-endian: value count, low-bit width, and size of the high-bit vector in bytes.
_HEADER = "<IBI"
_MAX_VALUES = 2**30


@dataclass(frozen=True)
class EliasFano:
    """A compressed sequence of n values bounded by u, using about 2 + log2(u / n) bits per value.

    The low `width` bits of each value are bit-packed in `lows`. The high bits are unary-coded: value i sets bit
    i + (value >> width) of `highs`. `marks` is the select index. It stores the 32-bit position of every 256th set
    bit, so finding the i-th set bit only scans a few words from the preceding sample.
    """

    size: int
    width: int
    marks: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned integers."""
        values = np.ascontiguousarray(values, "<u8")
        if len(values) > _MAX_VALUES or np.any(values[1:] < values[:-1]):
            raise ValueError(
                f"The values must never fall, and be at most {_MAX_VALUES}"
            )
        width = max(
            0, (int(values.max(initial=0)) // max(1, len(values))).bit_length() - 1
        )
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        set_positions = (values >> width).astype(np.int64) + np.arange(len(values))
        high_bits = np.zeros(set_positions.max(initial=-1) + 1, bool)
        high_bits[set_positions] = True
        packed = (
            np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits)
        )
        return cls(
            len(values), width, set_positions[::SELECT_STEP].astype("<u4"), *packed
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices [`start`, `stop`) without decoding the rest of the sequence."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(f"There are no values {start} to {stop} among {self.size}")
        if start == stop:
            return np.zeros(0, np.uint64)
        start_bit = int(self.marks[start // SELECT_STEP])
        next_sample = -(-stop // SELECT_STEP)
        stop_bit = (
            int(self.marks[next_sample])
            if next_sample < len(self.marks)
            else 8 * len(self.highs)
        )
        set_positions = (
            start_bit
            + np.flatnonzero(_bits(self.highs, start_bit, stop_bit))[
                start % SELECT_STEP :
            ]
        )
        high_parts = (set_positions[: stop - start] - np.arange(start, stop)).astype(
            np.uint64
        )
        low_bits = _bits(self.lows, start * self.width, stop * self.width).reshape(
            stop - start, self.width
        )
        return (high_parts << self.width) | (
            low_bits @ (np.uint64(1) << np.arange(self.width, dtype=np.uint64))
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, select index, low bits and high bits, in that order."""
        header = struct.pack(_HEADER, self.size, self.width, len(self.highs))
        return (
            header + self.marks.tobytes() + self.lows.tobytes() + self.highs.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple["EliasFano", int]:
        """Deserialize the sequence at `offset` and return it with the offset of the next unread byte."""
        size, width, num_high_bytes = struct.unpack_from(_HEADER, data, offset)
        offset = offset + struct.calcsize(_HEADER)
        arrays = []
        for dtype, length in (
            ("<u4", -(-size // SELECT_STEP)),
            ("u1", -(-size * width // 8)),
            ("u1", num_high_bytes),
        ):
            arrays.append(np.frombuffer(data, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(size, width, *arrays), offset


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
