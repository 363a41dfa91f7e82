"""End-to-end CLI tests that chain commands through their output files. The short texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from latebell.llm.cli import main
from latebell.llm.language_id import fit_language_model, detect_language
from tests.comparing import assert_same_rows, collect_rows

PASSAGE = " ".join(f"w{n}" for n in range(30))
TEXTS = [
    (1, PASSAGE, "a"),
    (2, PASSAGE.replace(" ", "\n"), "a"),
    (3, f"{PASSAGE} more", "b"),
    (4, "é 😀", "c"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands `@name` to `tmp_path / name` and returns a Parquet reader for those paths."""

    def run_command(command_line: str, *extra_args: str):
        main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command_line.split()),
                *extra_args,
            ]
        )
        return lambda name: spark.read.parquet(str(tmp_path / name))

    spark.createDataFrame(
        TEXTS, "doc_id BIGINT, text STRING, source STRING"
    ).write.parquet(str(tmp_path / "docs"))
    return run_command


def test_archived_pages_are_fetched_and_extracted_as_documents(spark, run, data_root):
    input_path = data_root / "sf0.001/pages.parquet"
    run(f"archive {input_path} @crawl")
    read_output = run("fetch @crawl @pages --where", "page_id < 9")
    assert_same_rows(
        read_output("pages"), spark.read.parquet(str(input_path)).where("page_id < 9")
    )
    run(f"templates {input_path} @templates")
    articles = run("extract @pages @articles --templates @templates")("articles")
    assert articles.columns == ["doc_id", "url", "text", "n_chars"]
    assert (
        articles.where("n_chars > 0 AND text NOT LIKE '%track(%'").count()
        == read_output("pages").count()
        > 0
    )


def test_saved_language_model_matches_in_memory_predictions(spark, run, data_root):
    input_path = data_root / "sf0.001/documents.parquet"
    docs = spark.read.parquet(str(input_path))
    expected = docs.withColumn(
        "language", detect_language(F.col("text"), fit_language_model(docs))
    )
    run(f"learn-languages {input_path} @model")
    labelled_df = run(f"identify @model {input_path} @labelled")("labelled")
    prediction_columns = "doc_id", "language.lang", "language.score"
    assert_same_rows(
        labelled_df.select(*prediction_columns),
        collect_rows(expected.select(*prediction_columns)),
    )
    filtered_df = run(f"identify @model {input_path} @kept --keep de --min-score 0.9")(
        "kept"
    )
    assert_same_rows(
        filtered_df,
        labelled_df.where("language.lang = 'de' AND language.score >= 0.9").drop(
            "language"
        ),
    )
    assert not filtered_df.isEmpty()
    with pytest.raises(SystemExit):
        run(f"identify @model {input_path} @none --keep German")


def test_dedup_commands_handle_exact_near_and_substring_duplicates(run):
    assert_same_rows(
        run("exact-dedup @docs @unique")("unique").select("doc_id"), [(1,), (3,), (4,)]
    )
    decisions = run("near-dedup @unique @near --decisions --percent 90")("near")
    assert_same_rows(
        decisions.select("doc_id", "component_id"), [(1, 1), (3, 1), (4, 4)]
    )
    deduplicated_df = run("substring-dedup @unique @cut --words 10")("cut")
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, PASSAGE), (3, "more"), (4, "é 😀")],
    )


def test_mix_upsamples_to_max_epochs_and_excludes_unweighted_sources(run):
    assert_same_rows(
        run("mix @docs @mix --weights b=1 --max-epochs 2")("mix").select("doc_id"),
        [(3,), (3,)],
    )


def test_encode_decode_round_trip_and_token_counts(run):
    tokens = run("encode @docs @tokens --offsets")("tokens")
    assert_same_rows(
        run("decode @tokens @texts")("texts").select("doc_id", "text", "source"), TEXTS
    )
    lengths = [row[0] for row in tokens.select(F.size("tokens.offsets")).collect()]
    read_output = run("count-tokens @docs @counts --limits 8 --quantiles 1")
    assert read_output("counts/limits").first().tokens_kept == sum(
        min(length, 8) for length in lengths
    )
    assert read_output("counts/quantiles").first().n_tokens == max(lengths)


def test_search_reads_queries_from_separate_table(spark, run, tmp_path):
    for name, rows in {
        "rows": [(1, [1.0, 0.0]), (2, [0.0, 2.0])],
        "queries": [(9, [1.0, 1.0])],
    }.items():
        spark.createDataFrame(
            rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"
        ).write.parquet(str(tmp_path / name))
    assert_same_rows(
        run("search @rows @queries @found -k 1")("found"), [(9, 1, 2, 2.0)]
    )


@pytest.mark.parametrize(
    "line",
    ["near-dedup @docs @out --percent 3", "encode @absent @out", "archive @docs @docs"],
)
def test_invalid_arguments_exit_with_code_2(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
