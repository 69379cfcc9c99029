"""NumPy helpers for vectorized tokenization and hashing of text batches."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPACE = 0x20

Item = TypeVar("Item")

# Small enough for a chunk's intermediate 64-bit arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17
_HASH_BASE = 0x9E3779B97F4A7C15


def chunk_by_size(
    items: Iterable[Item], limit: int = _CHUNK_BYTES, size: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size(item) + 1
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def map_texts(
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    text_bytes: Column,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Decode a binary UTF-8 column and apply ``func`` in chunks. Invalid bytes become U+FFFD."""

    def process_batch(column: pa.Array) -> pa.Array:
        texts = (value.as_py().decode(errors="replace") for value in column)
        return pa.concat_arrays(
            [func(chunk) for chunk in chunk_by_size(texts, chunk_bytes)]
        )

    return arrow_udf(process_batch, return_type)(text_bytes)


def group_into_lists(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> pa.Array:
    """Group ``values`` into ``num_groups`` lists by ``group_ids``, which must be sorted."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively so that every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


class SpanHasher:
    """64-bit polynomial rolling hash over arbitrary spans of an integer array, using prefix sums.

    A span's hash depends only on its content, not on its position.
    """

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        terms = values.astype(np.uint64)
        terms += 1
        terms *= powers[:-1]
        self._sums = np.zeros(len(powers), np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._unshift = powers[::-1] * np.uint64(pow(_HASH_BASE, -len(powers), 1 << 64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` values. Only the upper 32 bits are well mixed."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._unshift[: len(hashes)]
        return hashes


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated code points, with a space after each text."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Texts":
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        return cls(code_points, np.cumsum([0, *(len(text) + 1 for text in texts)]))

    @classmethod
    def folded(cls, texts: list[str]) -> "Texts":
        """Normalize texts to lowercase alphanumeric tokens, each followed by a single space."""
        lowercased = cls.of([text.lower() for text in texts])
        char_map = np.arange(lowercased.points.max(initial=SPACE) + 1, dtype=np.uint32)
        char_map[~np.strings.isalnum(char_map.view("U1"))] = SPACE
        code_points = char_map.take(lowercased.points)
        is_extra_space = code_points == SPACE
        is_extra_space[1:] &= is_extra_space[:-1].copy()
        num_dropped = np.searchsorted(
            np.flatnonzero(is_extra_space), lowercased.offsets
        )
        return cls(code_points[~is_extra_space], lowercased.offsets - num_dropped)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        in_word = (self.points != SPACE) & ((self.points < 0x09) | (self.points > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return boundaries[::2], boundaries[1::2]

    def string(self, start: int, end: int) -> str:
        return self.points[start:end].tobytes().decode("utf-32-le")
