"""Test block-based exact deduplication against grouping by full text. The texts are synthetic."""

import itertools
import re

from pyspark.sql import functions as F

from latebell.llm import exact_dedup
from latebell.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from latebell.llm.queries import exact_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_sql, documents, get_executed_plan


def reference_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    return [
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    ]


def test_query_matches_sql_definition(spark, corpus_dir):
    assert_matches_sql(exact_duplicate_groups, spark, corpus_dir)


def test_distinguishes_block_permutations_without_python_udfs(spark, monkeypatch):
    plans = []
    original_checkpointed = exact_dedup.checkpointed
    monkeypatch.setattr(
        exact_dedup,
        "checkpointed",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpointed(df),
    )
    permutations = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("a😀 ", repeat=length)
    ]
    texts = [None, *permutations, *["a😀a😀a"] * 600, "a\t\n😀", "a\x0b😀", "a\xa0😀"]
    result = exact_duplicates(documents(spark, enumerate(texts)), block_chars=2)
    assert_same_rows(result, reference_duplicate_groups(texts))
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*plans, get_executed_plan(result)])
    )


def test_distinguishes_long_texts_by_last_character(spark):
    texts = ["long text " * 300_000 + suffix for suffix in ("a", "b", "a", "")]
    assert_same_rows(
        exact_duplicates(documents(spark, enumerate(texts)), 1 << 20),
        reference_duplicate_groups(texts),
    )


def test_drop_exact_duplicates_keeps_all_columns_and_one_row_per_id(spark):
    docs = documents(
        spark,
        [
            (None, "a"),
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (3, "a"),
            (3, "b"),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(1, "a", "kept"), (3, "b", "kept"), (4, None, "kept")],
    )
    assert drop_exact_duplicates(docs.where(F.lit(False))).isEmpty()
