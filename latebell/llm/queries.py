"""Queries that run each corpus operator on a full table in a data directory, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebell.llm.bpe import Vocabulary, encode_text
from latebell.llm.exact_dedup import exact_duplicates, normalize_whitespace
from latebell.llm.html_extraction import extract_main_texts
from latebell.llm.language_id import fit_language_model, detect_language
from latebell.llm.mixing import cyclic_weights, mixing_plan
from latebell.llm.near_dedup import near_duplicates
from latebell.llm.neighbours import VectorSearch
from latebell.llm.rows import get_texts_by_id, read_corpus_table
from latebell.llm.shingles import Resemblance
from latebell.llm.substring_dedup import remove_repeats
from latebell.llm.suffix_trees import Windows
from latebell.llm.token_counts import length_histogram, length_profile
from latebell.llm.warc import read_records, write_archives
from latebell.workspace import checkpointed, new_folder


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its component, at 80% Jaccard similarity of four-word shingles."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        Resemblance(shingle_words=4, percent=80),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's template and other boilerplate."""
    return extract_main_texts(read_corpus_table(spark, data_dir, "pages"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document for its whitespace-normalized text, with that text's digest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    digests = get_texts_by_id(docs).select(
        "doc_id", F.sha2(normalize_whitespace(F.col("text")), 256).alias("text_sha256")
    )
    return exact_duplicates(docs).join(digests, "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives, and return the size and digest of each payload as read back."""
    path = new_folder(spark, "warc")
    records = read_records(
        write_archives(read_corpus_table(spark, data_dir, "pages"), path), path
    )
    payload_exprs = (
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    summaries = checkpointed(
        records.selectExpr("page_id", *payload_exprs, "record_type", "refers_to")
    )
    responses = summaries.where("record_type = 'response'")
    payloads = responses.selectExpr(
        "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    return responses.unionByName(
        summaries.select("page_id", "record_type", "refers_to").join(
            payloads, "refers_to"
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take from each document for a corpus-sized mix, cycling source weights through 1, 2 and 3."""
    return mixing_plan(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights((1, 2, 3))
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    tokens = encode_text(F.col("text"), Vocabulary.load(), round_trip=True)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", tokens.alias("tokens")
    )
    return docs.selectExpr(
        "doc_id",
        "bigint(size(tokens.token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(tokens.token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token length, return its document count, its quantile, and the tokens retained at that context limit."""
    return length_profile(
        length_histogram(
            read_corpus_table(spark, data_dir, "documents"), Vocabulary.load()
        )
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the quarter of the documents marked `held_out` from training."""
    held_out_sql = "crc32(string(doc_id)) % 4 = 2 AS held_out"
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", held_out_sql
    )
    prediction = detect_language(
        F.col("text"), fit_language_model(docs.where("NOT held_out"))
    )
    scored = docs.select("doc_id", "held_out", prediction.alias("verdict"))
    return scored.selectExpr(
        "doc_id", "held_out", "verdict.lang AS lang_pred", "verdict.score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorSearch(vectors, vectors.where("vec_id % 20 = 0"), k=20).approximate()


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-word spans that also occur in a document with a smaller id."""
    cleaned = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), Windows(words=50)
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
