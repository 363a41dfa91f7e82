"""Word-level language identification with support for mixed-language texts.

A conditional random field (see `crf`) is fitted on a bounded sample of labelled documents. Inference labels
every word of every text within its partition, with no shuffle. A text's language is the one with the largest
expected share of its words, and its score is that share.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latebell.llm.batches import to_list_array, iter_text_slices
from latebell.llm.crf import Chains, LanguageModel, train
from latebell.sources.sinks import write_table
from latebell.workspace import checkpointed, prepare_lookup_table

UNDETERMINED = "und"
SAMPLE_ROWS = 4000
SAMPLE_CHARS = 2000
MIN_SCORE = 0.5
_MATRIX_FIELDS = ("listed", "spelling_weights", "lexicon_weights", "transition_weights")
_PREDICTION_SCHEMA = "lang STRING, score DOUBLE, spans ARRAY<STRUCT<lang: STRING, start: BIGINT, end: BIGINT>>"


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_chars: int = SAMPLE_CHARS,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on up to `sample_rows` rows of `text, lang`, using a passage of up to `sample_chars` from each.

    The seeded sample is stratified: it has roughly the same number of rows per language, and all rows of a rare
    language. It depends only on the texts, not on row order. Rows with a null language or no letters are
    ignored; if no rows remain, the model predicts only `und`.
    """
    labelled = docs.select("text", "lang").where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    with_counts = labelled.join(
        prepare_lookup_table(docs.groupBy("lang").count()), "lang"
    )
    # `turn` is a row's expected rank in a random ordering of the rows in its language.
    randomized = with_counts.withColumn(
        "draw", F.expr(f"pmod(xxhash64(text, {seed}L), {1 << 52}) / {1 << 52}")
    )
    sampled = randomized.withColumn("turn", F.expr("draw * count")).where(
        F.col("turn") < sample_rows
    )
    start = f"1 + pmod(hash(text), greatest(length(text) - {sample_chars}, 0) + 1)"
    passages = sampled.selectExpr(
        "turn",
        "lang",
        f"make_valid_utf8(substring(text, {start}, {sample_chars})) AS passage",
    )
    train_df = (
        passages.where(F.col("passage").rlike(r"\p{L}"))
        .orderBy(*passages.columns)
        .limit(sample_rows)
    )
    train_rows = sorted(checkpointed(train_df).collect())
    texts = [row.passage for row in train_rows]
    languages = [row.lang for row in train_rows]
    return train(pa.array(texts or [""]), languages or [UNDETERMINED], seed)


def write_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model as a single-row Parquet table so that it can be reused on unlabelled corpora."""
    row = {"languages": model.languages, "lexicon": model.lexicon.to_pylist()}
    string_arrays = {
        name: pa.array([values], pa.list_(pa.string())) for name, values in row.items()
    }
    matrices = {
        name: pa.array([getattr(model, name).ravel()]) for name in _MATRIX_FIELDS
    }
    write_table(spark.createDataFrame(pa.table(string_arrays | matrices)), path)


def read_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by `write_language_model`."""
    table = spark.read.parquet(path).toArrow()
    languages = table["languages"][0].as_py()
    matrices = {
        name: table[name][0].values.to_numpy().reshape(-1, len(languages))
        for name in _MATRIX_FIELDS
    }
    return LanguageModel(languages, table["lexicon"][0].values, **matrices)


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    chains, word_positions = Chains.of(texts)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    lengths = np.diff(chains.bounds)
    expected_counts = np.zeros((len(texts), len(model.languages)))
    labels = np.zeros(0, np.int64)
    if lengths.any():
        marginals = model.marginals(chains)
        expected_counts[lengths > 0] = np.add.reduceat(
            marginals, chains.bounds[:-1][lengths > 0], dtype=np.float64
        )
        labels = marginals.argmax(axis=1)
    predicted_langs = lang_codes.take(
        np.where(lengths > 0, expected_counts.argmax(axis=1), len(model.languages))
    )
    scores = np.minimum(expected_counts.max(axis=1) / np.maximum(lengths, 1), 1) * (
        model.languages != [UNDETERMINED]
    )
    runs = np.append(
        np.flatnonzero(chains.opens | (labels != np.roll(labels, 1))), len(labels)
    )
    fields = [
        lang_codes.take(labels[runs[:-1]]),
        word_positions[runs[:-1]],
        word_positions[runs[1:] - 1] + 1,
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays(fields, ["lang", "start", "end"]),
        np.searchsorted(runs, chains.bounds),
    )
    return pa.StructArray.from_arrays(
        [predicted_langs, scores.round(4), spans], ["lang", "score", "spans"]
    )


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct with the overall `lang`, its `score` and the per-language `spans` for a text of any length.

    Spans are half-open ranges of word indices, with words split on ASCII whitespace. A text that is null or has
    no letters returns `und` with score 0 and no spans. Ties go to the first language in code point order.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield _predict_batch(model, texts)

    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(F.make_valid_utf8(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose detected language is in `languages` (default: any) with a score of at least `min_score`.

    Rows are evaluated independently and returned unchanged. Texts with no letters are always dropped. If the
    model was trained on no languages and `languages` is not set, all other rows are kept.
    """
    if model.languages == [UNDETERMINED] and languages is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = detect_language(F.col("text"), model)
    allowed_langs = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    return docs.where(
        prediction["lang"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )
