"""Tokenisation and 64-bit word and n-gram hashing for a batch of texts, computed on UTF-8 bytes within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from string import ascii_letters, digits, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20
MIN_ROW_BYTES = 64
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Byte class lookup tables. A token is a run of bytes of the same non-zero class; non-ASCII bytes count as letters.
NON_WHITESPACE = bytes(chr(byte) not in whitespace for byte in range(256))
ALPHANUMERIC = bytes(
    byte > 127 or chr(byte) in ascii_letters + digits for byte in range(256)
)
WORDS_AND_PUNCTUATION = bytes(map(sum, zip(NON_WHITESPACE, ALPHANUMERIC)))


class Lists(NamedTuple):
    """A ragged array of numbers: row `i` holds `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Lists":
        return cls(values, np.append(0, np.cumsum(sizes, dtype=np.int64)))

    @classmethod
    def of_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Lists":
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Lists":
        """Return the bytes of each string or binary value. Nulls become empty rows."""
        filled = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            filled.offset : filled.offset + len(filled) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.sizes())

    def each(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def counted(self) -> tuple["Lists", np.ndarray]:
        """Return each row's sorted distinct values and their counts."""
        sorted_lists = Lists(self.values.copy(), self.offsets)
        for row in sorted_lists.each():
            row.sort()
        boundaries = find_run_boundaries(sorted_lists.values, self.offsets)
        return Lists(
            sorted_lists.values[boundaries[:-1]],
            np.searchsorted(boundaries, self.offsets),
        ), np.diff(boundaries)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes are reinterpreted as signed, since Spark has no unsigned type."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets, values)


def find_run_boundaries(
    values: np.ndarray, breaks: np.ndarray | None = None
) -> np.ndarray:
    """Return the start of each run of equal values, plus the end of the last. Runs are also split at `breaks`."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    if breaks is not None:
        is_boundary[breaks] = True
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES, row_bytes: int = MIN_ROW_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `target_bytes`, counting each row as at least `row_bytes`. Texts are never split."""
    row_sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), row_bytes)
    boundaries = find_run_boundaries(
        (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // target_bytes
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    row_bytes: int = MIN_ROW_BYTES,
) -> Callable:
    """Create an Arrow UDF that passes `func` about a megabyte of whole texts at a time to bound its memory use."""

    @F.arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_bytes(texts, row_bytes=row_bytes)]
        )

    return apply_in_batches


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [
        row.tobytes().decode(errors="replace") for row in Lists.of_bytes(texts).each()
    ]


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including the end, padding with zeros."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def words(
    texts: pa.Array, byte_classes: bytes = NON_WHITESPACE, lower: bool = True
) -> Lists:
    """Return the token hashes of each text, lowercasing ASCII letters unless `lower` is false."""
    raw = Lists.of_bytes(texts)
    data = raw.values.tobytes().lower() if lower else raw.values.tobytes()
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = find_run_boundaries(class_ids, raw.offsets)
    token_indices = np.flatnonzero(class_ids[boundaries[:-1]])
    starts = boundaries[token_indices]
    ends = boundaries[token_indices + 1]

    chunk_counts = (ends - starts + 7) // 8
    chunks = Lists.of_sizes(np.repeat(starts, chunk_counts), chunk_counts)
    chunk_starts = chunks.values + 8 * chunks.places()
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).astype(np.uint64)
    content = uint64_windows(data)[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(content) + remaining_bytes), chunks.offsets[:-1]
    )
    return Lists(hashes, np.searchsorted(starts, raw.offsets))


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of `length` values by repeatedly doubling the window size."""
    values = hashes = values.astype(np.uint64, copy=False)
    width = 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(HASH_MULTIPLIER, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_MULTIPLIER) + values[width:]
            width += 1
    return hashes


def ngrams(tokens: Lists, length: int, short_rows: bool = False) -> Lists:
    """Return each row's n-gram hashes. With `short_rows`, a non-empty row shorter than `length` is hashed whole."""
    sizes = tokens.sizes()
    starts = tokens.offsets + np.arange(len(tokens.offsets)) * (length - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = tokens.values
    counts = np.maximum(sizes - length + 1, np.minimum(sizes, short_rows))
    return Lists.of_sizes(
        mix64(rolling_hashes(padded, length)[concat_ranges(starts[:-1], counts)]),
        counts,
    )


def shingles(texts: pa.Array, length: int) -> Lists:
    """Hash each text's shingles of `length` words. A shorter text has one shingle, or none if it has no words."""
    return ngrams(words(texts), length, short_rows=True)
