"""Task-local operations on word shingles: fast similarity sketches, parity bits and exact set comparison."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latebell.llm.batches import (
    GOLDEN_RATIO_64,
    Words,
    mix64,
    ranges,
    find_run_offsets,
    split_words,
)

_EMPTY_BIN = np.uint64(2**64 - 1)
_RANDOM_VALUE_BITS = 40
_PARITY_BITS = 2048
_BANDING_FALSE_NEGATIVE_RATE = 2e-7
_SCREENING_FALSE_NEGATIVE_RATE = 1e-7
_BUCKET_BYTES = 7
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class Resemblance:
    """Two texts match if their shingle sets have a Jaccard similarity of at least `percent`.

    A pair with similarity s shares no band with probability about (1 - s ** band_width) ** bands. The sketch's
    `coordinates` are split into the widest bands that keep this under 2e-7 at the threshold: 40 bands of 5 by default.
    A threshold that is too low for any band width is rejected; it needs more coordinates.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 200

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be from 1 to 100 percent"
            )
        if not self.band_width:
            raise ValueError(
                f"{self.coordinates} coordinates would miss pairs that share {self.percent} percent"
            )

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Check whether two sets of the given sizes that share `overlap` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    @property
    def band_width(self) -> int:
        def miss_rate(width: int) -> float:
            return (1 - (self.percent / 100) ** width) ** (self.coordinates // width)

        return max(
            (
                width
                for width in range(1, self.coordinates + 1)
                if miss_rate(width) <= _BANDING_FALSE_NEGATIVE_RATE
            ),
            default=0,
        )

    @property
    def bands(self) -> int:
        return self.coordinates // self.band_width

    @property
    def tag_bytes(self) -> int:
        return max(_BUCKET_BYTES - self.band_width, 1)

    @property
    def least_agreement(self) -> int:
        """The minimum number of equal coordinates to require, for a false negative rate of 1e-7 by the Chernoff bound."""
        similarity = self.percent / 100
        size = self.coordinates

        def chernoff_bound(fraction: float) -> float:
            terms = ((fraction, similarity), (1 - fraction, 1 - similarity))
            return math.exp(
                -size * sum(p * math.log(p / max(q, 1e-300)) for p, q in terms if p)
            )

        return next(
            count
            for count in range(size + 1)
            if chernoff_bound(count / size) > _SCREENING_FALSE_NEGATIVE_RATE
        )


def split_lowercase_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    return split_words(pc.ascii_lower(texts))


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def _build_shingles(
    codes: np.ndarray, words: Words, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per shingle position, and the shingle count of each text.

    A text with too few words has one shingle, padded with zeros.
    """
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    starts = ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    return [
        codes.take(starts + k, mode="clip") * (starts + k < ends)
        for k in range(shingle_size)
    ], counts


def hash_shingle_sets(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    columns, counts = _build_shingles(words.hashes(), words, shingle_size)
    hashes = reduce(lambda acc, word: acc * GOLDEN_RATIO_64 + word, columns)
    return [
        distinct(text_hashes)
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
    ]


def compute_similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a sketch of `size` values per set (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).

    In each round every element is hashed to a bin and a value, and a bin keeps the minimum value from the
    earliest round that reached it. Round `size + b` sends all elements to bin `b`, so every bin is filled.
    Two sketches match in a bin with probability equal to the Jaccard similarity, and the number of matches obeys
    Chernoff bounds. Hashing of a set stops once its sketch is full, after about `len + size * log(size)` hashes.
    """
    bins = np.full((len(sets), size), _EMPTY_BIN)
    elements = np.concatenate(sets)
    set_idx = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    n_rounds = 0
    while len(elements):
        # Later rounds never overwrite earlier ones, so batching rounds does not change the result.
        rounds = np.arange(
            n_rounds, min(n_rounds + 1 + n_rounds // 3, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + mix64(rounds + GOLDEN_RATIO_64))
        bin_idx = np.where(
            rounds < size,
            (hashes >> _RANDOM_VALUE_BITS) * size >> 64 - _RANDOM_VALUE_BITS,
            rounds - size,
        )
        values = rounds << _RANDOM_VALUE_BITS | hashes & (1 << _RANDOM_VALUE_BITS) - 1
        np.minimum.at(
            bins.reshape(-1),
            (set_idx * size + bin_idx.view(np.int64)).ravel(),
            values.ravel(),
        )
        unfilled = (bins == _EMPTY_BIN).any(axis=1)[set_idx]
        elements = elements[unfilled]
        set_idx = set_idx[unfilled]
        n_rounds = n_rounds + len(rounds)
    return bins


def compute_band_tags(sketches: np.ndarray, rule: Resemblance) -> np.ndarray:
    """Hash the full values in each band of each sketch to a tag of `rule.tag_bytes` bytes.

    Only one byte of each coordinate is stored. That estimates similarity well, but among billions of texts most
    would collide with an unrelated text on five such bytes. The tag extends each bucket key to at least 56 bits.
    """
    banded = sketches[:, : rule.bands * rule.band_width].reshape(
        len(sketches), rule.bands, -1
    )
    hashes = reduce(
        lambda acc, values: mix64(acc + values),
        np.moveaxis(banded, 2, 0),
        GOLDEN_RATIO_64,
    )
    return (
        hashes[:, :, None] >> np.arange(rule.tag_bytes, dtype=np.uint64) * 8
    ).astype(np.uint8)


def compute_parity_bits(elements: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each set element flips one bit (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

    Shared elements cancel out, so the Hamming distance of two bitmaps is at most the size of the symmetric difference.
    The bound always holds, and it is close for sets of up to a few thousand elements.
    """
    flips = np.bincount(
        (mix64(elements) % _PARITY_BITS).view(np.int64), minlength=_PARITY_BITS
    )
    return np.packbits(flips & 1)


def _count_shared_shingles(words: Words, shingle_size: int) -> np.ndarray:
    """Return the number of shingles shared by each pair of texts, with the set sizes on the diagonal."""

    def encode_prefix(acc: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (
            pa.array(acc.astype(np.int64) << 32 | word)
            .dictionary_encode()
            .indices.to_numpy()
        )

    columns, counts = _build_shingles(words.numbers(), words, shingle_size)
    n_texts = len(counts)
    entries = reduce(encode_prefix, columns).astype(np.int64) * n_texts + np.repeat(
        np.arange(n_texts), counts
    )
    shingles, text_idx = np.divmod(distinct(entries), n_texts)
    doc_freq = np.diff(find_run_offsets(shingles))
    shared_freq = doc_freq[doc_freq > 1]
    row_idx = text_idx[np.repeat(doc_freq > 1, doc_freq)]
    col_idx = np.repeat(np.arange(len(shared_freq)), shared_freq)
    overlap = np.zeros((n_texts, n_texts))
    offsets = find_run_offsets(col_idx // _COLUMNS_PER_BATCH)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        incidence = np.zeros(
            (n_texts, col_idx[end - 1] % _COLUMNS_PER_BATCH + 1), np.float32
        )
        incidence[row_idx[start:end], col_idx[start:end] % _COLUMNS_PER_BATCH] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, np.bincount(text_idx, minlength=n_texts))
    return overlap


def cluster_similar_texts(words: Words, rule: Resemblance) -> np.ndarray:
    """Label each text in a bounded batch of non-blank texts with the smallest index in its connected component.

    The full sets are compared, and shingles are dictionary-encoded rather than hashed, so the comparison is exact.
    """
    overlap = _count_shared_shingles(words, rule.shingle_words)
    sizes = overlap.diagonal()
    adjacency = rule.holds(overlap, sizes[:, None], sizes)
    labels = np.arange(len(sizes))
    while (
        (min_labels := np.where(adjacency, labels, len(sizes)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels
