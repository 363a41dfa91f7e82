"""Tests for BPE encoding (against tiktoken and tokenizers), round trips and token counts. All texts are synthetic."""

import base64
import math
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from latebell.llm import bpe
from latebell.llm.bpe import (
    MULTILINGUAL_RANKS,
    Encoder,
    Vocabulary,
    decode_to_text,
    encode_text,
)
from latebell.llm.queries import token_length_profile, token_round_trips
from latebell.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import ODD_TEXTS, documents, get_executed_plan

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_CHARACTERS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'stall1.é€«あ😀"


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    }


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(TRICKY_CHARACTERS) | st.text(), min_size=1))
def test_token_ids_match_tiktoken(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        expected_ids(text or "") for text in texts
    ]


def test_token_ids_match_with_long_runs_special_tokens_and_full_cache(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 50)
    small_cache_encoder = Encoder(vocabulary)
    for text in [
        "a" * 20_001,
        " " * 5_000 + "x",
        "<|endoftext|>",
        "so long " * 400_000,
        "so it's long",
    ]:
        assert small_cache_encoder.encode(pa.array([text]))[
            0
        ].values.to_numpy().tolist() == expected_ids(text)


def test_round_trip_query_hashes_ids_and_decoded_bytes_in_single_pass(
    spark, corpus_dir, texts, expected_ids
):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    ids = {doc_id: expected_ids(text) for doc_id, text in texts.items()}
    df = token_round_trips(spark, str(corpus_dir))
    assert get_executed_plan(df).count(
        "encode("
    ) == 1 and "Exchange" not in get_executed_plan(df)
    assert_same_rows(
        df,
        [
            (n, len(ids[n]), hash_text(",".join(map(str, ids[n]))), hash_text(texts[n]))
            for n in texts
        ],
    )


def test_json_tokenizer_ids_and_offsets_match_hugging_face(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    hf_tokenizer = Tokenizer.from_file(path)
    vocabulary = Vocabulary.load(path)
    hf_tokenizer.post_processor = None
    docs_df = documents(spark, [(None, text) for text in ODD_TEXTS])
    tokens_df = docs_df.select(
        encode_text(F.col("text"), vocabulary, offsets=True).alias("t")
    )
    result_df = tokens_df.select(
        "t.*", decode_to_text(F.col("t.token_ids"), vocabulary)
    )
    expected = {text: hf_tokenizer.encode(text or "") for text in ODD_TEXTS}
    assert_same_rows(
        result_df,
        [
            (expected[text].ids, expected[text].offsets, text or "")
            for text in ODD_TEXTS
        ],
    )


def test_decode_joins_multi_token_characters_and_replaces_invalid_sequences(
    spark, vocabulary, expected_ids
):
    ids = expected_ids("a𓀀")
    assert len(ids) > 2
    cases = [
        (ids, "a𓀀"),
        (ids[:-1], "a�"),
        ([ids[0], None, -1, 10**6], "a���"),
        ([], ""),
        (None, ""),
    ]
    cases_df = spark.createDataFrame(cases, "ids ARRAY<INT>, expected STRING")
    assert_same_rows(
        cases_df.select("ids", decode_to_text(F.col("ids"), vocabulary)), cases
    )


def test_length_profile_matches_python_reference(
    spark, corpus_dir, texts, expected_ids
):
    lengths = sorted(len(expected_ids(text)) for text in texts.values())
    expected = [
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            min((n for n in lengths if n > limit), default=None),
            sum(n <= limit for n in lengths) / len(lengths),
            sum(min(n, limit) for n in lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in set(lengths)
    ]
    assert_same_rows(token_length_profile(spark, str(corpus_dir)), expected)


def test_computes_quantiles_and_truncated_totals_from_profile(spark, vocabulary):
    lengths = [2, 2, 2, 3, 7, 7, 1023, 1024, 5000, 5000]
    profile_df = length_profile(
        length_histogram(documents(spark, [(1, " a" * n) for n in lengths]), vocabulary)
    )
    probabilities = [0, 0.1, 0.3, 0.31, 0.7, 1]
    limits = [0, 1, 2, 5, 1023, 1024, 4999, 5000, 10**6]
    quantiles = [
        (float(p), lengths[max(math.ceil(round(p * 10, 9)), 1) - 1])
        for p in probabilities
    ]
    assert_same_rows(length_quantiles(profile_df, probabilities), quantiles)
    retained = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    totals = [
        (
            limit,
            sum(n > limit for n in lengths),
            retained[limit],
            sum(lengths) - retained[limit],
        )
        for limit in limits
    ]
    assert_same_rows(truncated_totals(profile_df, limits), totals)
