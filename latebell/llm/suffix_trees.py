"""Task-local suffix sampling and repeat detection with sparse word-level suffix trees.

Each window's seed is its minimizer: the run of `seed_words` words with the smallest hash. The seed's start is
the window's anchor. Identical windows have the same anchor offset, and adjacent windows usually share an anchor.
Only suffixes that start at anchors are indexed, about one in eighteen, yet no repeated window is missed
(compare Grabowski and Raniszewski, "Sampled suffix array with minimizers", 2017).
"""

from dataclasses import dataclass

import numpy as np

from latebell.llm.batches import GOLDEN_RATIO_64, Words, mix64, ranges, find_run_offsets

# A seed's 64-bit key starts with one hash byte for each of these prefix lengths, in words. Suffixes that share a
# prefix therefore share the leading bytes of their keys, and each additional byte represents a longer prefix.
PREFIX_WORDS = (1, 2, 4, 8)
PREFIX_BITS = (8, 16, 24, 32, 64)


@dataclass(frozen=True)
class Windows:
    """Minimum repeat length and seed length, in words. The seed length only affects performance."""

    words: int = 50
    seed_words: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.words:
            raise ValueError("a seed must have at least one word and fit into a window")


def _compute_seed_keys(
    word_hashes: np.ndarray, anchors: np.ndarray, seed_words: int
) -> np.ndarray:
    keys = np.zeros(len(anchors), np.uint64)
    prefix_hashes = np.zeros(len(anchors), np.uint64)
    for length in range(1, seed_words + 1):
        prefix_hashes = mix64(prefix_hashes + word_hashes[anchors + length - 1])
        if length in PREFIX_WORDS:
            keys |= prefix_hashes >> 56 << 64 - PREFIX_BITS[PREFIX_WORDS.index(length)]
    return (keys | prefix_hashes >> 32).view(np.int64)


def sample_suffixes(
    words: Words, settings: Windows
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each anchor's document index, its `seed` key and the span of words that its windows cover.

    The span begins at word `start` of the document, `lead` words before the anchor, and has `length` words.
    """
    word_hashes = words.hashes()
    num_positions = max(len(word_hashes) - settings.seed_words + 1, 0)
    seed_hashes = np.zeros(num_positions, np.uint64)
    for offset in range(settings.seed_words):
        seed_hashes = (
            seed_hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + num_positions]
        )
    # Pack the position into the low bits so that the sliding minimum picks the leftmost seed on ties.
    minimizers = mix64(seed_hashes) >> 32 << 32 | np.arange(
        num_positions, dtype=np.uint64
    )
    width = 1
    while (step := min(width, settings.words - settings.seed_words + 1 - width)) > 0:
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    starts = ranges(words.bounds[:-1], np.maximum(words.counts - settings.words + 1, 0))
    anchors = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    run_offsets = find_run_offsets(anchors)
    starts = starts[run_offsets[:-1]]
    anchors = anchors[run_offsets[:-1]]
    doc_indices = np.searchsorted(words.bounds, anchors, "right") - 1
    lengths = np.diff(run_offsets) + settings.words - 1
    spans = {
        "start": starts - words.bounds[doc_indices],
        "lead": anchors - starts,
        "length": lengths,
    }
    spans = {name: values.astype(np.int32) for name, values in spans.items()}
    return doc_indices, {
        "seed": _compute_seed_keys(word_hashes, anchors, settings.seed_words),
        **spans,
    }


class CompactTrie:
    """A compacted trie of word sequences, stored as sorted leaves and a longest common prefix (LCP) array.

    These two arrays encode the whole tree: an internal node of depth d is a maximal run of leaves with an LCP of
    at least d (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
    """

    def __init__(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        direction: int,
    ) -> None:
        """Build leaf `i` from `lengths[i]` entries of `word_ids`, read forwards (1) or backwards (-1) from `starts[i]`."""
        offsets = np.arange(lengths.max() + 1, dtype=np.int32)
        paths = word_ids.take(starts[:, None] + direction * offsets, mode="clip") * (
            offsets < lengths[:, None]
        )
        self._leaves = np.argsort(
            paths.astype(">u4").view(f"S{4 * len(offsets)}").ravel()
        )
        sorted_paths = paths[self._leaves]
        self._parting_depths = (
            (sorted_paths[1:] != sorted_paths[:-1]) | (sorted_paths[1:] == 0)
        ).argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor that is at least `depth` words deep."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._parting_depths < depth)
        return node_ids


def find_repeats_in_spans(
    spans: Words, leads: np.ndarray, doc_ids: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the span indices and start and end word offsets of text repeated from an earlier document.

    `doc_ids` must be sorted in ascending order.

    One trie indexes the suffixes at the anchors, and another the words before the anchors in reverse order.
    Two leaves that share a node of depth `window_size - n` in the first and of depth `n` in the second have the
    same window around their anchors. All windows of a span contain its anchor, so its matches form a single range.
    """
    word_ids = spans.numbers()
    anchors = spans.bounds[:-1] + leads
    forward = CompactTrie(word_ids, anchors, spans.counts - leads, 1)
    backward = CompactTrie(word_ids, anchors - 1, leads, -1)
    starts = np.zeros_like(leads)
    ends = np.zeros_like(leads)
    for lookback in range(leads.max() + 1):
        node_pairs = forward.nodes_at(window_size - lookback) * len(
            leads
        ) + backward.nodes_at(lookback)
        _, first_indices, group_ids = np.unique(
            node_pairs, return_index=True, return_inverse=True
        )
        is_repeated = doc_ids[first_indices[group_ids]] < doc_ids
        starts = np.where(is_repeated, leads - lookback, starts)
        ends = np.maximum(ends, is_repeated * (leads - lookback + window_size))
    span_indices = np.flatnonzero(ends)
    return span_indices, starts[span_indices], ends[span_indices]
