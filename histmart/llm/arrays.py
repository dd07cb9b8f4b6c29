"""Shared executor-side helpers for tokenising text batches and processing them as flat arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Lowercases A-Z and maps non-alphanumeric bytes to spaces. All non-ASCII bytes are treated as letters.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all ``values`` as one flat array, and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given ``sizes``, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    ends = np.cumsum(sizes, dtype=np.int64)
    shifts = np.repeat(starts - ends + sizes, sizes)
    return shifts + np.arange(len(shifts))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def iter_batch_slices(texts: pa.Array, slice_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``slice_bytes``, to limit intermediate array sizes."""
    offsets = find_run_offsets(flatten_bytes(texts)[1][:-1] // slice_bytes)
    return map(slice, offsets[:-1].tolist(), offsets[1:].tolist())


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of uint64 values, using the SplitMix64 finaliser."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


class WordBatch:
    """A batch of UTF-8 texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``bounds[t]`` up to
    ``bounds[t + 1]``. ``translation_table`` is applied to the bytes before they are split.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes | None = None):
        # Texts are separated by a space, and the padding allows an eight-byte read from any word's start.
        self.data = b" ".join(
            [b"", *texts.to_numpy(zero_copy_only=False), b" " * 8]
        ).translate(translation_table)
        self.text_starts = flatten_bytes(texts)[1] + np.arange(1, len(texts) + 2)
        is_space = is_whitespace(np.frombuffer(self.data, np.uint8))
        self.starts = np.flatnonzero(is_space[:-1] > is_space[1:]) + 1
        self.ends = np.flatnonzero(is_space[:-1] < is_space[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with one space after each, and their byte offsets."""
        data = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = ~is_whitespace(data)
        data[self.ends], keep_mask[self.ends] = 32, True
        return data[keep_mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes, deterministic across tasks."""
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = (self.ends - self.starts).clip(0, prefix_bytes)
        hashes = combine_hashes(
            sizes.view(np.uint64),
            uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            chunks = (
                uint64_windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], chunks)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
            for i in pending
        ]
        return hashes
