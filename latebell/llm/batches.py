"""NumPy and Arrow helpers used inside tasks: size-bounded batch slicing, word splitting and hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_text_slices(batches: Iterable, column: str | None = None) -> Iterator:
    """Slice text arrays, or record batches with the text `column`, at row boundaries.

    A slice holds at most `SLICE_BYTES` plus one text, which bounds the working memory of a task.
    """
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column] if column else batch).fill_null(0).to_numpy()
        )
        slice_offsets = find_run_offsets(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)
        for start, end in zip(slice_offsets[:-1], slice_offsets[1:], strict=True):
            yield batch.slice(start, end - start)


class Words(NamedTuple):
    """The flattened words of several texts. The words of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> "Words":
        return Words(self.values.filter(mask), sizes_to_offsets(mask)[self.bounds])

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based ids. The ids are only meaningful within this array."""
        return self.values.dictionary_encode().indices.to_numpy() + 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across tasks."""
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(to_list_array(self.values, self.bounds), " ")


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split on ASCII whitespace (space, and tab through carriage return). A null text has no words."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words = Words(word_lists.values, word_lists.offsets.to_numpy())
    return words.where(pc.binary_length(words.values).to_numpy() > 0)
