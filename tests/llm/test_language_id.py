"""Test CRF inference against brute-force enumeration, and accuracy on held-out texts. The languages are synthetic."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from latebell.llm.crf import Chains, forward_backward
from latebell.llm.language_id import (
    fit_language_model,
    filter_by_language,
    detect_language,
)
from latebell.llm.queries import predicted_languages
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, get_executed_plan, with_clashing_columns

SYLLABLES = {
    "ka": "ka ko ki ta na".split(),
    "lu": "lu le mo ta na".split(),
    "жи": "жи ва до ре".split(),
}
RNG = random.Random(5)


def generate_text(language: str, word_count: int) -> str:
    return " ".join(
        "".join(RNG.choices(SYLLABLES[language], k=RNG.randint(1, 3)))
        for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, 40), lang)
        for lang, count in (("ka", 900), ("lu", 90), ("жи", 3))
        for _ in range(count)
    ]
    docs = spark.createDataFrame(
        [*rows, (None, "no"), ("123", "no"), ("unlabelled", None)],
        "text STRING, lang STRING",
    )
    return fit_language_model(
        with_clashing_columns(docs), sample_rows=60, sample_chars=150
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng, lengths = np.random.default_rng(0), [7, 1, 5]
    emissions = rng.random((sum(lengths), 3))
    transitions = rng.random((3, 3)) + 50 * np.eye(3)
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(sum(lengths)), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        path_scores = emissions[positions, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        np.add.at(
            marginals, (positions, paths), path_scores[:, None] / path_scores.sum()
        )
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            path_scores[:, None] / path_scores.sum(),
        )
    actual = forward_backward(
        emissions, np.isin(np.arange(sum(lengths)), [0, 7, 8]), transitions
    )
    np.testing.assert_allclose(actual[0], marginals, rtol=1e-4)
    np.testing.assert_allclose(actual[1], transition_counts, rtol=1e-4)


def test_held_out_accuracy_meets_threshold(spark, data_root):
    labels = dict(
        collect_rows(
            spark.read.parquet(str(data_root / "sf0.01/documents.parquet")).select(
                "doc_id", "lang"
            )
        )
    )
    rows = predicted_languages(spark, str(data_root / "sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, corpus_dir, tmp_path
):
    docs = spark.read.parquet(str(corpus_dir / "documents.parquet"))
    mislabelled_df = docs.withColumn(
        "lang", F.expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    mislabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    actual, expected = (
        sorted(collect_rows(predicted_languages(spark, str(data_dir))))
        for data_dir in (tmp_path, corpus_dir)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=2e-4
    )


def test_ambiguous_word_is_labelled_from_context(model):
    assert model.languages == sorted(SYLLABLES)
    chains, _ = Chains.of(pa.array(["kako kiko tana koka", "lule molu tana lemo"]))
    assert model.marginals(chains).argmax(axis=1).tolist() == [0] * 4 + [1] * 4


def test_detects_dominant_language_and_spans_over_full_text(spark, model):
    texts = [
        "KAKO, kiko 42 koka! lule molu lemo lulu жива доре",
        "kako " * 2000 + "lule " * 500_000,
    ]
    texts += [None, "", "1 + \u0301"]
    predictions = documents(spark, enumerate(texts)).select(
        "doc_id", detect_language(F.col("text"), model).alias("v")
    )
    multilingual_result, long_text_result, *non_alphabetic_results = (
        result for _, result in sorted(collect_rows(predictions))
    )
    assert multilingual_result == (
        "lu",
        pytest.approx(4 / 9, abs=0.02),
        (("ka", 0, 4), ("lu", 4, 8), ("жи", 8, 10)),
    )
    assert long_text_result == (
        "lu",
        pytest.approx(0.996, abs=0.002),
        (("ka", 0, 2000), ("lu", 2000, 502_000)),
    )
    assert non_alphabetic_results == [("und", 0, ())] * 3


def test_filter_preserves_rows_and_evaluates_udf_once(spark, model):
    rows = [
        (1, "kako"),
        (1, "kako"),
        (None, "lule"),
        (2, "kako kiko lule molu жива доре"),
        (3, "42"),
        (4, None),
    ]
    docs = documents(spark, rows)
    filtered_df = filter_by_language(docs, model)
    assert get_executed_plan(filtered_df).count("label(") == 1
    assert_same_rows(filtered_df, collect_rows(docs)[:3])
    assert_same_rows(
        filter_by_language(docs, model, ["lu"]).select("text"), [("lule",)]
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark,
):
    docs = documents(spark, [(1, "kako"), (2, "42")])
    empty_model = fit_language_model(
        docs.withColumn("lang", F.lit(None).cast("string"))
    )
    assert {
        result[:2]
        for (result,) in collect_rows(
            docs.select(detect_language(F.col("text"), empty_model))
        )
    } == {("und", 0)}
    assert_same_rows(filter_by_language(docs, empty_model).select("doc_id"), [(1,)])
