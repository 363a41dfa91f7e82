"""Test each pipeline stage with injected synthetic documents, and every query on empty tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from latebell.llm import queries
from latebell.llm.rows import DOCUMENT_COLUMNS
from latebell.workspace import stored
from tests.llm.corpus import with_clashing_columns

QUERIES = [
    query
    for query in vars(queries).values()
    if getattr(query, "__module__", None) == queries.__name__
]


def test_each_stage_processes_previous_stage_output(spark, data_root, vocabulary):
    source_df = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    base_text = " ".join(
        reversed(source_df.where("lang = 'en' AND n_chars > 3000").first().text.split())
    )
    injected_texts = {
        1000: base_text,
        1001: base_text.replace(" ", "\n "),
        1002: f"{base_text} the end",
    }
    injected_texts |= {1003: "12 + 34", 1004: None, None: "the"}
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    docs = with_clashing_columns(
        source_df.union(spark.createDataFrame([*rows, rows[0]], source_df.schema))
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name)
        outputs.append(docs.toArrow())

    assert all(
        tuple(output.column_names) == DOCUMENT_COLUMNS for output in outputs[:-1]
    )
    language_filtered, exact_deduped, near_deduped, mixed, tokenized = (
        Counter(output["doc_id"].to_pylist()) for output in outputs
    )
    assert [
        [counts[doc_id] for doc_id in injected_texts]
        for counts in (language_filtered, exact_deduped, near_deduped, mixed)
    ] == [
        [2, 1, 1, 0, 0, 1],
        [1, 0, 1, 0, 0, 0],
        [1, 0, 0, 0, 0, 0],
        [3, 0, 0, 0, 0, 0],
    ]
    assert (
        len(language_filtered) >= 0.99 * source_df.count()
        and language_filtered > exact_deduped > near_deduped
    )
    assert set(mixed) < set(near_deduped) and tokenized == mixed
    tokens = outputs[-1].combine_chunks()
    decoded = vocabulary.bytes_of(tokens["token_ids"].chunk(0)).cast(pa.string())
    assert sorted(decoded.to_pylist()) == sorted(outputs[-2]["text"].to_pylist())
    assert all(tokens["round_trip"].to_pylist())


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, data_root, tmp_path, query):
    for table in ("documents.parquet", "pages.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / table).empty_table(),
            tmp_path / table,
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_from_failed_stage(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir, calls = str(data_root / "sf0.001"), []

    def make_stage(name: str, condition: str) -> tuple:
        def apply_filter(spark, docs, sf_dir):
            calls.append(name)
            return docs.where(condition)

        return name, apply_filter

    first_stage = make_stage("first", "doc_id < 9")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "assert_true(doc_id < 5) IS NULL")],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id > 6")]
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run_with_checkpoints(
            spark, data_dir, str(tmp_path)
        ).collect()
    ) == [7, 8]
    assert calls == ["first", "second", "second"]
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_with_checkpoints(
            spark, str(data_root / "sf0.01"), str(tmp_path)
        )
