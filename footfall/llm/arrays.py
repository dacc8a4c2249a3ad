"""NumPy views of Arrow batches for vectorized text processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this size to bound task memory and make good use of the CPU cache.
SLICE_BYTES = 2**19
_BYTES_PER_ROW = 256

WHITE_SPACE = b" \t\n\v\f\r"

# An odd multiplier with evenly distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray:
    """Variable-length numeric rows in a flat buffer: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values = values
        self.offsets = offsets
        self.sizes = np.diff(offsets)

    @classmethod
    def with_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, running_total(np.asarray(sizes, np.int64)))

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray]) -> RaggedArray:
        return cls.with_sizes(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def stack(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of several ragged arrays."""
        return cls.with_sizes(
            *map(
                np.concatenate, zip(*((array.values, array.sizes) for array in arrays))
            )
        )

    @classmethod
    def from_arrow(cls, column: pa.Array, dtype: np.dtype | str = "u1") -> RaggedArray:
        """Reinterpret the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array with one binary value per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def is_among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the values that are in ``byte_set``. The values must be bytes."""
        return np.frombuffer(
            self.values.tobytes().translate(
                bytes(byte in byte_set for byte in range(256))
            ),
            bool,
        )

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Sum ``data``, an array aligned with ``values``, per row."""
        return self.reduce(
            np.add, data.astype(np.result_type(data, np.int64), copy=False)
        )

    def reduce(self, ufunc: np.ufunc, data: np.ndarray) -> np.ndarray:
        """Reduce ``data``, an array aligned with ``values``, per row. Empty rows reduce to 0."""
        result = np.zeros(len(self), data.dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(data, self.offsets[:-1][non_empty])
        return result

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, keeping every row."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.sizes[rows]
        return RaggedArray.with_sizes(
            self.values[concat_ranges(self.offsets[rows], sizes)], sizes
        )

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order and an aligned array of their counts."""
        # On most CPUs, NumPy's SIMD sort only supports types of 32 bits or more.
        values = self.values.astype(
            np.int32 if self.values.itemsize < 4 else self.values.dtype
        )
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        run_starts = np.flatnonzero(is_first)
        distinct = values[run_starts[:-1]].astype(self.values.dtype, copy=False)
        return RaggedArray(
            distinct, np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)

    def distinct(self) -> RaggedArray:
        return self.counted()[0]


def running_total(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading 0."""
    return np.cumulative_sum(values, include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = running_total(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split into consecutive ``(start, end)`` chunks. Excluding its last item, each totals less than ``limit``."""
    chunk_ids = running_total(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``limit`` bytes in the ``text`` column. A text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        for start, end in split_by_size(sizes, limit):
            yield batch.slice(start, end - start)


def to_code_points(texts: pa.Array) -> RaggedArray:
    strings = texts.to_pylist()
    return RaggedArray.with_sizes(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
        list(map(len, strings)),
    )


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through ``func``, calling it once per distinct character."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [
        func(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup[code_points]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


class WordSpans:
    """Byte spans of the separator-delimited words in a batch of texts."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        self.text = RaggedArray.from_arrow(texts)
        in_word = ~self.text.is_among(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self._offsets = np.searchsorted(self.starts, self.text.offsets)

    def per_text(self, values: np.ndarray) -> RaggedArray:
        """Group per-word values by text."""
        return RaggedArray(values, self._offsets)

    def hashes(self) -> RaggedArray:
        """Hash each word to 64 bits by summing its mixed 8-byte chunks, each keyed by the remaining length."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining = (np.repeat(self.ends, chunk_counts) - chunk_starts).view(np.uint64)
        chunks = sliding_uint64(self.text.values)[chunk_starts] << (
            np.uint64(64) - 8 * np.minimum(remaining, 8)
        )
        hash_sums = running_total(mix64(chunks + remaining * HASH_MULTIPLIER))
        return self.per_text(np.diff(hash_sums[running_total(chunk_counts)]))


def hash_ngrams(words: RaggedArray, n: int, keep_short: bool = False) -> RaggedArray:
    """Hash every n-gram in each row of word hashes, in order.

    With ``keep_short``, a non-empty row with fewer than ``n`` words gets a single hash of all its words.
    """
    total = len(words.values)
    remaining = np.repeat(words.offsets[1:], words.sizes) - np.arange(total)
    hashes = words.values.copy()
    for step in range(1, n):
        hashes *= HASH_MULTIPLIER
        hashes[:-step] += words.values[step:] * (remaining[:-step] > step)
    mask = remaining >= n
    if keep_short:
        mask[words.offsets[:-1][words.sizes > 0]] = True
    return RaggedArray(mix64(hashes), words.offsets).where(mask)
