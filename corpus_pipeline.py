"""Convert raw documents to token ids for training, using the operators in `latebell.llm`.

Each stage takes the session, the previous stage's output and the data directory. All but the last return
rows with the `documents` schema. Extra columns are ignored, and empty input produces empty output.

When run as a script, it takes a data directory and an output directory, and resumes an interrupted run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebell.llm.bpe import Vocabulary, encode_text
from latebell.llm.exact_dedup import drop_exact_duplicates
from latebell.llm.language_id import fit_language_model, filter_by_language
from latebell.llm.mixing import cyclic_weights, mix_sources
from latebell.llm.near_dedup import drop_near_duplicates
from latebell.llm.rows import DOCUMENT_COLUMNS, read_corpus_table
from latebell.llm.shingles import Resemblance
from latebell.session import build_session
from latebell.sources.folders import Folder
from latebell.workspace import stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in one of the languages learned from the labelled documents.

    Texts that are null or have no letters are dropped. A null `lang` only excludes the row from model fitting.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the smallest id. Also drop duplicate rows and null ids."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component at 80% five-word shingle similarity. Texts with no words are kept."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), Resemblance(shingle_words=5, percent=80)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input word count with source weights cycling through 1, 2, 3. Each row appears 0 to 3 times."""
    return mix_sources(
        docs.select(*DOCUMENT_COLUMNS),
        cyclic_weights((1, 2, 3)),
        share=1.0,
        max_epochs=3,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to the original text. Null text yields no tokens."""
    tokens = encode_text(F.col("text"), Vocabulary.load(), round_trip=True)
    return docs.select(*DOCUMENT_COLUMNS, tokens.alias("tokens")).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(tokens.token_ids)) AS n_tokens",
        "tokens.token_ids",
        "tokens.decoded = binary(coalesce(text, '')) AS round_trip",
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each stage to `<output>/<stage>` and resume after the last completed stage.

    Checkpoints are committed atomically, so an application failure loses at most one stage. An output directory
    is tied to one data directory, which must not change between attempts.
    """
    output_dir = Folder(spark, output).create()
    input_uri = Folder(spark, sf_dir).uri
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir.write_note("_input", input_uri)
    if (recorded_uri := output_dir.read_note("_input")) != input_uri:
        raise FileExistsError(f"{output} holds a run on {recorded_uri}")
    for name, stage in STAGES:
        checkpoint_dir = Folder(spark, output_dir.child(name))
        if not checkpoint_dir.exists():
            staging_dir = checkpoint_dir.hidden_sibling("draft")
            stage(spark, docs, sf_dir).write.parquet(
                staging_dir.path, compression="zstd"
            )
            staging_dir.move_to(checkpoint_dir.path)
        docs = spark.read.parquet(checkpoint_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids for training."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a folder for the table of each stage; give it again to resume"
    )
    args = parser.parse_args()
    run_with_checkpoints(build_session(), args.data_dir, args.output)
