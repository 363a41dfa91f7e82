"""Test source targets against hand-computed water-filling, and check sampling guarantees. The texts are synthetic."""

import random
from collections import Counter

import pytest

from latebell.llm.mixing import (
    mix_sources,
    mixing_plan,
    named_weights,
    allocate_source_targets,
)
from latebell.llm.queries import source_mix
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_clashing_columns

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        allocations = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in allocations
            if allocations[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


@pytest.mark.parametrize(
    ("share", "targets"),
    [(0.01, [4, 4, 2, 0, 0]), (1, [30, 450, 520, 0, 0]), (9, [30, 450, 2400, 0, 0])],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, share, targets):
    rows = [
        ("a", 10, 2.0),
        ("b", 150, 2.0),
        ("c", 800, 1.0),
        ("d", 0, 5.0),
        ("e", 40, None),
    ]
    sources = spark.createDataFrame(
        rows, "source STRING, source_size BIGINT, weight DOUBLE"
    )
    assert_same_rows(
        allocate_source_targets(sources, share).select("source", "target"),
        zip("abcde", targets, strict=True),
    )


def test_query_meets_source_targets_with_whole_documents(spark, corpus_dir):
    docs = collect_rows(
        spark.read.parquet(str(corpus_dir / "documents.parquet")).select(
            "doc_id", "text", "source"
        )
    )
    docs = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in docs
    ]
    source_names = sorted(
        {source for *_, source in docs}, key=lambda source: (source is None, source)
    )
    sizes = {
        name: sum(size for _, size, source in docs if source == name)
        for name in source_names
    }
    targets = reference_targets(
        sizes, {name: i % 3 + 1 for i, name in enumerate(source_names)}
    )
    plan = source_mix(spark, str(corpus_dir)).collect()
    assert_same_rows(
        [row[:4] for row in plan],
        [
            (doc_id, size, sizes[source], targets[source])
            for doc_id, size, source in docs
        ],
    )
    for name in source_names:
        source_rows = [row for row in plan if row.source == name and row.size]
        epochs = targets[name] // sizes[name]
        assert all(
            row.taken == row.copies * row.size
            and epochs <= row.copies <= min(epochs + 1, 3)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(row.size for row in source_rows) / 2
        )


def test_sampling_is_deterministic_per_seed_and_skips_oversized_document(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "w " * rng.randrange(1, 60), rng.choice(["hot", "hot", None]))
        for doc_id in range(900)
    ]
    docs = spark.createDataFrame([*rows, (900, "w " * 200_000, "hot")], DOCS_SCHEMA)
    weights = named_weights({"hot": 1, None: 1})
    baseline_plan, repartitioned_plan, reseeded_plan = (
        sorted(collect_rows(mixing_plan(df, weights, share=0.05, seed=seed)))
        for df, seed in ((docs, 0), (docs.repartition(7), 0), (docs, 1))
    )
    assert baseline_plan == repartitioned_plan != reseeded_plan
    for source in ("hot", None):
        source_rows = [row for row in baseline_plan if row[-1] == source]
        assert sum(row[4] for row in source_rows) == pytest.approx(
            source_rows[0][3], abs=30
        )


def test_mix_sources_upsamples_whole_rows(spark):
    rows = [
        (1, "a b", "rare"),
        (1, "a b", "rare"),
        (None, "a", "rare"),
        (2, None, "rare"),
        (3, "w " * 98, "unwanted"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    mixed_df = mix_sources(docs, named_weights({"rare": 1}))
    assert Counter(collect_rows(mixed_df)) == {collect_rows(docs)[0]: 3}
