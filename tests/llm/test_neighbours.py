"""Test multi-probe LSH properties and check vector search against brute force. The vectors built here are synthetic."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pytest

from latebell.llm.neighbours import SearchSettings, VectorSearch, recall
from latebell.llm.queries import nearest_embeddings
from latebell.llm.stable_hashing import Hashing, generate_perturbations
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import get_executed_plan, with_clashing_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def reference_nearest_neighbours(
    vectors: dict[int, list], every: int, k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in ids[ids % every == 0]:
        scores = (matrix * np.array(vectors[query_id])).sum(axis=1)
        top_k_indices = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (int(query_id), rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k_indices, start=1)
        ]
    return rows


def assert_search_recall(
    actual: list[tuple], vectors: dict[int, list], every: int, k: int
) -> None:
    expected = reference_nearest_neighbours(vectors, every, k)
    assert [row[:2] for row in sorted(actual)] == [row[:2] for row in sorted(expected)]
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(np.dot(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_probes_are_distinct_and_ordered_by_hit_rate():
    assert len({tuple(row) for row in generate_perturbations(3, 1000)}) == 27
    rng = np.random.default_rng(0)
    queries = rng.standard_normal((4000, 16))
    neighbours = queries + 0.4 * rng.standard_normal(queries.shape)
    hashing = Hashing.draw(1.0, (2, 6, 16), 1.0, 41, seed=0)
    hits = (
        hashing.probes(queries)
        == hashing.buckets(
            neighbours / np.linalg.norm(neighbours, axis=1, keepdims=True)
        )[:, :, None]
    )
    hit_rates = [group.mean() for group in np.split(hits, [1, 2, 5, 11, 21], axis=2)]
    assert all(earlier > later for earlier, later in itertools.pairwise(hit_rates))


def test_query_meets_recall_target(spark, data_root):
    embeddings = spark.read.parquet(str(data_root / "sf0.1/embeddings.parquet"))
    actual = collect_rows(nearest_embeddings(spark, str(data_root / "sf0.1")))
    assert_search_recall(
        actual,
        dict(collect_rows(embeddings.select("vec_id", "embedding"))),
        every=20,
        k=20,
    )


def test_search_handles_varying_norms_and_skew_with_small_tiles(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((1500, 12)) * rng.lognormal(0, 0.7, (1500, 1))
    matrix[::3] = 9 * np.ones(12)
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)
    search = VectorSearch(
        embeddings,
        embeddings.where("vec_id % 5 = 0"),
        7,
        SearchSettings(4, tile_components=12 * 150),
    )
    exact_df = search.exact()
    approximate_df = search.approximate()
    assert "Join" not in get_executed_plan(
        exact_df
    ) and "Cartesian" not in get_executed_plan(exact_df)
    assert_same_rows(exact_df, reference_nearest_neighbours(vectors, 5, 7))
    assert_search_recall(collect_rows(approximate_df), vectors, 5, 7)
    assert [
        row.vec_id
        for row in approximate_df.where("query_id = 15").orderBy("rank").collect()
    ] == [0, 3, 6, 9, 12, 18, 21]
    assert recall(exact_df.where("rank = 1"), exact_df) == pytest.approx(1 / 7)


def test_search_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_vectors = {0: [1.0, 0.0], -2: [-1.0, 0.5], 3: [0.0, 2.0], 5: [0.0, -2.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (3, valid_vectors[3]),
        (None, [5.0, 5.0]),
        *zip(itertools.count(10, 2), invalid_vectors),
    ]
    embeddings = with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    search = VectorSearch(embeddings, embeddings.where("vec_id % 2 = 0"), 20)
    hashing = search.fit()
    assert hashing.sample_recall == 1
    single_probe_hashing = replace(hashing, crossings=hashing.crossings[:1])
    assert_same_rows(
        search.approximate(single_probe_hashing),
        reference_nearest_neighbours(valid_vectors, 2, 20),
    )
