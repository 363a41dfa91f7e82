"""Tests for suffix tree substring deduplication against a brute-force reference. All texts are synthetic."""

import random

import pytest

from latebell.llm.queries import repeated_passages_removed
from latebell.llm.substring_dedup import build_prefix_groups, remove_repeats
from latebell.llm.suffix_trees import Windows
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_sql, documents, words


def reference_substring_dedup(texts: list[list[str]], window_size: int) -> list[tuple]:
    first_doc_by_window, rows = {}, []
    for doc_id, text in enumerate(texts):
        removed_positions = set()
        for pos in range(len(text) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(text[pos : pos + window_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(pos, pos + window_size))
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        ends = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        deduped_text = " ".join(
            word for pos, word in enumerate(text) if pos not in removed_positions
        )
        rows.append(
            (
                doc_id,
                len(text),
                len(removed_positions),
                list(zip(starts, ends, strict=True)),
                deduped_text,
            )
        )
    return rows


def test_query_matches_sql_definition(spark, corpus_dir):
    assert_matches_sql(repeated_passages_removed, spark, corpus_dir)


@pytest.mark.parametrize(
    ("windows", "group_suffixes"),
    [(Windows(), 25), (Windows(9, 4), 100), (Windows(3, 3), 900)],
)
def test_removes_exactly_the_duplicate_windows(spark, windows, group_suffixes):
    rng, size = random.Random(2), windows.words
    passage = words(rng, 3 * size)
    long_text = words(rng, 30_000)
    texts = [
        words(rng, rng.randrange(9)) + passage + words(rng, rng.randrange(9))
        for _ in range(40)
    ]
    texts += [
        words(rng, 5) + long_text[pos : pos + size + pos % 3 - 1] + words(rng, 5)
        for pos in range(0, 9000, 100)
    ]
    texts += [rng.choices("ab", k=rng.randrange(80)) for _ in range(60)]
    texts += [
        ["a"] * 200,
        ["a"] * size,
        ["a"] * (size - 1),
        ["a", "b"] * 70,
        ["b", "a"] * 40,
        words(rng, size) * 3,
        [],
    ]
    rng.shuffle(texts)
    texts = [long_text, *texts, long_text[100:]]
    result_df = remove_repeats(
        documents(spark, enumerate(map("\n ".join, texts))), windows, group_suffixes
    )
    assert_same_rows(result_df, reference_substring_dedup(texts, size))


def get_join_row_counts(plan) -> list[int]:
    """Return the output row count of each join in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return get_join_row_counts(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return get_join_row_counts(plan.plan())
    counts = (
        [plan.metrics().apply("numOutputRows").value()] if "Join" in node_name else []
    )
    return counts + [
        n
        for i in range(plan.children().size())
        for n in get_join_row_counts(plan.children().apply(i))
    ]


def test_repeated_bigram_produces_bounded_join_rows_per_document(spark):
    rng = random.Random(4)
    texts = [
        words(rng, rng.randrange(4))
        + ["a", "b"] * rng.randrange(200, 300)
        + words(rng, 2)
        for _ in range(20)
    ]
    result_df = remove_repeats(
        documents(spark, enumerate(map(" ".join, texts))), group_suffixes=100
    )
    assert_same_rows(result_df, reference_substring_dedup(texts, Windows.words))
    assert max(
        get_join_row_counts(result_df._jdf.queryExecution().executedPlan())
    ) <= 5 * len(texts)


def test_duplicate_row_is_not_matched_against_itself(spark):
    docs_df = documents(
        spark, [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "x a b"), (3, None)]
    )
    result_df = remove_repeats(docs_df, Windows(2, 1)).select(
        "doc_id", "n_removed", "text"
    )
    assert_same_rows(result_df, [(1, 0, "a b c"), (2, 2, "x"), (3, 0, "")])


def test_prefixes_are_extended_only_for_oversized_groups(spark):
    sizes = {
        0x0101 << 48: 4,
        0x0102 << 48: 6,
        0x0201 << 48: 9,
        0x0202 << 48: 8,
        (0x0202 << 48) + 1: 8,
        0x03 << 56: 11,
    }
    groups_df = build_prefix_groups(
        spark.createDataFrame(sizes.items(), "seed BIGINT, suffixes BIGINT"), 10
    )
    assert_same_rows(
        groups_df.select("seed", "bits"), zip(sizes, (8, 8, 16, 64, 64), strict=False)
    )
