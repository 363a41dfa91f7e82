"""A linear-chain conditional random field that labels words with languages (Lafferty, McCallum and Pereira, 2001)."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latebell.llm.batches import sizes_to_offsets, ranges, split_words

FEATURE_BITS = 17
LEXICON_WORDS = 500
_MAX_NGRAM_LENGTH = 3
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BOUNDARY_MARKER = " "
_LANE_WORDS = 256
# Training: number of steps, word spans sampled per step, mean span length, and spans concatenated per chain.
_STEPS = 150
_RUNS = 128
_RUN_WORDS = 24
_RUNS_PER_CHAIN = 4
_LEARNING_RATE, _DECAY = 0.15, 1e-3


class Chains(NamedTuple):
    """Per-text sequences of the words that contain letters. `entries` indexes the dictionary of lowercase `forms`."""

    forms: pa.Array
    entries: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> tuple["Chains", np.ndarray]:
        """Return the chains for `texts` and each retained word's position among all words of its text."""
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        forms = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"^\PL+|[^\pL\pM]+", ""
        )
        form_ids = encoded.indices.to_numpy()
        alpha_indices = np.flatnonzero(
            (pc.binary_length(forms).to_numpy() > 0)[form_ids]
        )
        offsets = np.searchsorted(alpha_indices, words.bounds)
        return cls(forms, form_ids[alpha_indices], offsets), alpha_indices - np.repeat(
            words.bounds[:-1], np.diff(offsets)
        )

    @property
    def opens(self) -> np.ndarray:
        """Boolean mask marking the first word of each chain."""
        is_start = np.zeros(len(self.entries) + 1, bool)
        is_start[self.bounds] = True
        return is_start[:-1]


def _extract_spelling_features(forms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed affixes and n-grams of up to three letters, indexed by length and position, and each form's offsets.

    Each form is padded with boundary markers, and an n-gram that includes one is an affix. Zero means no feature.
    """
    padded_text = (
        _BOUNDARY_MARKER
        + _BOUNDARY_MARKER.join(forms.to_numpy(zero_copy_only=False))
        + _BOUNDARY_MARKER * (_MAX_NGRAM_LENGTH + 1)
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets(pc.utf8_length(forms).to_numpy() + 1)
    size = offsets[-1]
    is_letter = code_points != ord(_BOUNDARY_MARKER)
    features = []
    hashes = np.zeros(size, np.uint32)
    within_word = np.ones(size, bool)
    for shift in range(_MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[shift : shift + size]
        ) * _NGRAM_HASH_MULTIPLIER
        is_affix = ~(is_letter[:size] & is_letter[shift : shift + size])
        features.append(
            (hashes >> 32 - FEATURE_BITS)
            * (within_word & (is_affix | (shift < _MAX_NGRAM_LENGTH)))
        )
        within_word &= is_letter[shift : shift + size] | (shift == 0)
    return np.stack(features), offsets


def _compute_forward_messages(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each word's forward message from the preceding words in its chain, normalized to sum to one.

    Words are split into vectorized lanes. Each lane starts from a uniform message, and the pass repeats until
    each lane's initial state matches the previous lane's final state. This fixed point equals the sequential result.
    """
    num_words, num_labels = emissions.shape
    num_steps = min(_LANE_WORDS, math.isqrt(num_words) + 1)
    pad_size = -num_words % num_steps
    uniform = np.float32(1 / num_labels)
    padded = np.pad(emissions, ((0, pad_size), (0, 0)), constant_values=1)
    lanes = padded.reshape(-1, num_steps, num_labels).transpose(1, 2, 0).copy()
    reset_mask = np.pad(is_start, (0, pad_size)).reshape(-1, num_steps).T.copy()
    messages = np.empty_like(lanes)
    initial_state = np.full(lanes.shape[1:], uniform)
    while True:
        state = initial_state
        for step in range(num_steps):
            messages[step] = np.where(reset_mask[step], uniform, state)
            state = transitions.T @ (messages[step] * lanes[step])
            state /= state.sum(axis=0)
        if np.allclose(state[:, :-1], initial_state[:, 1:], rtol=1e-5, atol=0):
            return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_words]
        initial_state[:, 1:] = state[:, :-1]


def forward_backward(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts from positive potentials."""
    ones = np.ones(len(transitions), np.float32)
    forward = _compute_forward_messages(emissions, is_start, transitions) * emissions
    backward = _compute_forward_messages(
        emissions[::-1], np.roll(is_start, -1)[::-1], transitions.T
    )[::-1]
    joint = forward * backward
    next_backward = (emissions * backward)[1:]
    edge_scales = ~is_start[1:] / ((forward[:-1] @ transitions * next_backward) @ ones)
    return joint / (joint @ ones)[:, None], transitions * (
        forward[:-1].T @ (next_backward * edge_scales[:, None])
    )


@dataclass(frozen=True)
class LanguageModel:
    """The CRF parameters. `listed` marks which languages' lexicons contain each word in `lexicon`."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    spelling_weights: np.ndarray
    lexicon_weights: np.ndarray
    transition_weights: np.ndarray

    def _features(self, forms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            *_extract_spelling_features(forms),
            self.listed[pc.index_in(forms, self.lexicon).fill_null(-1).to_numpy()],
        )

    def _infer(
        self, chains: Chains, features: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        spelling_features, offsets, lexicon_features = features
        position_scores = sum(
            self.spelling_weights.take(row, axis=0) for row in spelling_features
        )
        scores = (
            np.add.reduceat(position_scores, offsets[:-1])
            + lexicon_features @ self.lexicon_weights
        )
        emissions = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))
        return forward_backward(
            emissions.take(chains.entries, axis=0),
            chains.opens,
            np.exp(self.transition_weights),
        )

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return the marginal probability of each language for each word, given its whole chain."""
        return self._infer(chains, self._features(chains.forms))[0]

    def gradients(self, chains: Chains, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the log-likelihood gradients (observed minus expected feature counts) for the three weight matrices."""
        spelling_features, offsets, lexicon_features = features = self._features(
            chains.forms
        )
        marginals, expected_transitions = self._infer(chains, features)
        one_hot = np.eye(len(self.languages), dtype=np.float32)[labels]
        form_grad = np.stack(
            [
                np.bincount(chains.entries, residuals, len(lexicon_features))
                for residuals in (one_hot - marginals).T
            ]
        )
        feature_grad = np.tile(
            np.repeat(form_grad, np.diff(offsets), axis=1), len(spelling_features)
        )
        spelling_grad = np.stack(
            [
                np.bincount(spelling_features.ravel(), row, 1 << FEATURE_BITS)
                for row in feature_grad
            ],
            axis=1,
        )
        spelling_grad[0] = 0
        return (
            spelling_grad,
            lexicon_features.T @ form_grad.T,
            one_hot[:-1].T @ (one_hot[1:] * ~chains.opens[1:, None])
            - expected_transitions,
        )


def _synthesize_code_switched_chains(
    sample: Chains, labels: np.ndarray, rng: np.random.Generator
) -> tuple[Chains, np.ndarray]:
    """Build code-switched chains with per-word labels by concatenating random spans from single-label texts."""
    text_lengths = np.diff(sample.bounds)
    text_indices = rng.choice(np.flatnonzero(text_lengths), _RUNS)
    span_lengths = np.minimum(
        rng.geometric(1 / _RUN_WORDS, _RUNS), text_lengths[text_indices]
    )
    span_starts = sample.bounds[text_indices] + rng.integers(
        text_lengths[text_indices] - span_lengths + 1
    )
    unique_ids, form_ids = np.unique(
        sample.entries[ranges(span_starts, span_lengths)], return_inverse=True
    )
    chains = Chains(
        sample.forms.take(unique_ids),
        form_ids,
        sizes_to_offsets(span_lengths)[::_RUNS_PER_CHAIN],
    )
    return chains, np.repeat(labels[text_indices], span_lengths)


def train(texts: pa.Array, languages: list[str], seed: int) -> LanguageModel:
    """Fit a CRF to monolingual texts that contain letters, using AdaGrad on the conditional likelihood."""
    classes, labels = np.unique(np.array(languages, object), return_inverse=True)
    sample, _ = Chains.of(texts)
    lexicon_features = np.zeros((len(sample.forms) + 1, len(classes)), np.float32)
    word_labels = np.repeat(labels, np.diff(sample.bounds))
    canonical_ids = pc.index_in(sample.forms, sample.forms).to_numpy()
    for label in range(len(classes)):
        counts = np.bincount(canonical_ids[sample.entries[word_labels == label]])
        most_frequent = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        lexicon_features[most_frequent[counts[most_frequent] > 1], label] = 1
    lexicon_ids = np.flatnonzero(lexicon_features.any(axis=1))
    weights = [
        np.zeros((num_rows, len(classes)), np.float32)
        for num_rows in (1 << FEATURE_BITS, len(classes), len(classes))
    ]
    model = LanguageModel(
        list(classes),
        sample.forms.take(lexicon_ids),
        lexicon_features[[*lexicon_ids, -1]],
        *weights,
    )

    rng = np.random.default_rng(seed)
    squared_grad_sums = [np.ones_like(param) for param in weights]
    for _ in range(_STEPS if len(sample.entries) else 0):
        gradients = model.gradients(
            *_synthesize_code_switched_chains(sample, labels, rng)
        )
        for param, squared_grad_sum, gradient in zip(
            weights, squared_grad_sums, gradients, strict=True
        ):
            regularized_grad = gradient.astype(np.float32) - _DECAY * param
            squared_grad_sum += regularized_grad * regularized_grad
            param += _LEARNING_RATE * regularized_grad / np.sqrt(squared_grad_sum)
    return model
