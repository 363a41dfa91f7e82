"""Test similarity sketch guarantees and check near-duplicate detection against brute force. The texts are synthetic."""

import itertools
import random

import numpy as np
import pytest

from latebell.llm.near_dedup import drop_near_duplicates, near_duplicates
from latebell.llm.queries import near_duplicate_components
from latebell.llm.shingles import (
    Resemblance,
    compute_band_tags,
    compute_similarity_sketches,
    compute_parity_bits,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_sql, documents, words


def reference_components(
    texts: list[list[str]], shingle_size: int, percent: int = 80
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(text[i : i + shingle_size])
            for i in range(max(len(text) - shingle_size, 0) + 1)
        }
        for text in texts
    ]
    labels = list(range(len(shingle_sets)))
    for a, b in itertools.combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if labels[a] != labels[b] and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketches_estimate_jaccard_similarity_and_pairs_at_threshold_become_candidates(
    union,
):
    rule, num_pairs = Resemblance(), 300
    elements = np.random.default_rng(union).integers(
        2**64, size=(num_pairs, union), dtype=np.uint64
    )
    full_sketches, subset_sketches = (
        compute_similarity_sketches(list(sets), rule.coordinates)
        for sets in (elements, elements[:, : union * 4 // 5])
    )
    matches = full_sketches == subset_sketches
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.mean(axis=1).std() < 1.15 * np.sqrt(0.8 * 0.2 / rule.coordinates)
    assert matches.sum(axis=1).min() >= rule.least_agreement
    assert matches.reshape(num_pairs, rule.bands, -1).all(axis=2).any(axis=1).all()


def test_singleton_sketch_fills_all_coordinates_and_is_independent_of_batch():
    singletons = [np.array([element], np.uint64) for element in range(200)]
    sketches = compute_similarity_sketches(
        [*singletons, np.arange(9000, dtype=np.uint64)], 128
    )
    assert (sketches != 2**64 - 1).all()
    assert (compute_similarity_sketches(singletons[7:8], 128) == sketches[7]).all()


def test_band_tags_prevent_false_collisions_and_match_for_equal_bands():
    rule = Resemblance(percent=50)
    sketches = compute_similarity_sketches(
        list(
            np.random.default_rng(0).integers(2**64, size=(2000, 30), dtype=np.uint64)
        ),
        200,
    )
    stored_bytes = sketches.astype(np.uint8)[:, : rule.band_width]
    tags = compute_band_tags(sketches, rule)[:, 0]
    assert (
        len(np.unique(stored_bytes, axis=0))
        < 2000
        == len(np.unique(np.hstack([stored_bytes, tags]), axis=0))
    )
    sketches[:, rule.band_width :] += 1
    assert (compute_band_tags(sketches, rule)[:, 0] == tags).all()


@pytest.mark.parametrize(
    ("percent", "shape"),
    [(20, (200, 1)), (50, (100, 2)), (80, (40, 5)), (100, (1, 200))],
)
def test_band_count_and_width_are_derived_from_threshold(percent, shape):
    rule = Resemblance(percent=percent)
    assert (rule.bands, rule.band_width) == shape


@pytest.mark.parametrize(
    "settings",
    [{"percent": 5}, {"percent": 101}, {"coordinates": 4}, {"shingle_words": 0}],
)
def test_similarity_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Resemblance(**settings)


def test_finds_all_pairs_exactly_at_low_threshold(spark):
    rng = random.Random(2)
    texts = [
        text[:length]
        for text in (words(rng, 44) for _ in range(60))
        for length in (44, 24)
    ]
    actual = near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), Resemblance(percent=50)
    )
    assert_same_rows(actual, reference_components(texts, 5, percent=50))
    assert actual.where("kept").count() == 60


@pytest.mark.parametrize(
    ("unshared", "at_least"), [(0, 0), (40, 36), (400, 300), (40_000, 900)]
)
def test_parity_bits_give_lower_bound_on_set_difference(unshared, at_least):
    elements = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    hamming_distance = np.bitwise_count(
        compute_parity_bits(elements) ^ compute_parity_bits(elements[unshared:])
    ).sum()
    assert at_least <= hamming_distance <= unshared


def test_query_matches_sql_definition(spark, corpus_dir):
    assert_matches_sql(near_duplicate_components, spark, corpus_dir)


def test_components_match_reference_when_buckets_exceed_block_size(spark):
    rng = random.Random(1)

    def replace_words(text: list[str], num_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(text)), num_edits))
        return [
            words(rng, 1)[0] if i in positions else word for i, word in enumerate(text)
        ]

    original = words(rng, 120)
    shared_prefix = words(rng, 60)
    long_text = words(rng, 40_000)
    short_text = words(rng, 14)
    texts = [replace_words(original, rng.randrange(5)) for _ in range(120)]
    texts += [shared_prefix + words(rng, rng.randrange(4, 30)) for _ in range(80)]
    texts += itertools.accumulate(
        range(25), lambda text, _: replace_words(text, 2), initial=words(rng, 120)
    )
    texts += [
        long_text,
        replace_words(long_text, 500),
        short_text,
        short_text[:12],
        words(rng, 3) + short_text[3:],
        *(words(rng, n) for n in range(1, 30)),
    ]
    rng.shuffle(texts)
    actual = near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), block_docs=6
    )
    assert_same_rows(actual, reference_components(texts, 5))


def test_drop_near_duplicates_keeps_blank_texts_and_one_row_per_id(spark):
    docs = documents(
        spark,
        [
            (None, "a b"),
            (1, "A b"),
            (1, "A b"),
            (2, "a\nb"),
            (3, None),
            (4, " "),
            (5, "a b c"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (3,), (4,), (5,)])
