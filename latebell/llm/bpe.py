"""Byte-level BPE with the `tokenizers` library, over Arrow batches.

The library works on characters, so each of the 256 bytes maps to one printable character in its
vocabulary. Decoding inverts that mapping and concatenates the bytes of all tokens before decoding them as UTF-8,
which restores characters that were split across tokens.

The operators are column functions. Rows are processed independently, regardless of their ids, with no shuffle.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from latebell.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    ranges,
    iter_text_slices,
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Bytes that map to themselves; the rest map to consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHARACTER_OF_BYTE = {
    byte: 256 + n for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_BYTE_OF_CHARACTER = {character: byte for byte, character in _CHARACTER_OF_BYTE.items()}
_REMEMBERED_BYTES = 8 << 20
_CHUNKS_PER_CALL = 2048


@dataclass(frozen=True)
class Vocabulary:
    """A JSON-serialized tokenizer and the bytes of each token, indexed by id. It has no special tokens."""

    definition: str
    token_bytes: pa.BinaryArray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `.tiktoken` rank file or a byte-level `.json` tokenizer. The file is only needed on the driver.

        Defaults to the multilingual rank file in the directory set by the TOKENIZER_DIR environment variable.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        tokenizer = Tokenizer(
            Tokenizer.from_file(str(file)).model
            if file.suffix == ".json"
            else _load_bpe_from_ranks(file)
        )
        # ByteLevel splits on 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+ and maps bytes to characters.
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        return cls(
            tokenizer.to_str(),
            pa.array(t.translate(_BYTE_OF_CHARACTER).encode("latin-1") for t in tokens),
        )

    def bytes_of(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. A null list is treated as empty, and a null or unknown id becomes U+FFFD."""
        ids = token_ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.token_bytes))
        )
        decoded_tokens = self.token_bytes.take(
            pc.if_else(in_vocabulary, ids, None)
        ).fill_null("\ufffd".encode())
        return pc.binary_join(
            to_list_array(
                decoded_tokens,
                sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )


def _load_bpe_from_ranks(file: Path) -> models.BPE:
    """Build a BPE model from a rank file. Any two tokens that concatenate to a third form a merge with its rank."""
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    ranks = {
        base64.b64decode(token_b64)
        .decode("latin-1")
        .translate(_CHARACTER_OF_BYTE): int(rank)
        for token_b64, rank in entries
    }
    splits = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    return models.BPE(
        ranks,
        [pair for pair in splits if pair[0] in ranks and pair[1] in ranks],
        ignore_merges=True,
    )


def _to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary_texts = texts.cast(pa.binary()).fill_null(b"")
    buffer = pc.binary_join(
        to_list_array(binary_texts, np.array([0, len(binary_texts)])), b""
    )[0].as_buffer()
    return np.frombuffer(buffer, np.uint8), sizes_to_offsets(
        pc.binary_length(binary_texts).to_numpy()
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts where ASCII whitespace follows non-whitespace. No pre-tokenizer match spans such a boundary."""
    data, text_offsets = _to_utf8_buffer(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    # Don't split after possible non-ASCII whitespace: two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


class Encoder:
    """A per-task tokenizer. Words repeat, so it keeps a size-bounded cache of token ids by chunk."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._token_sizes = pc.binary_length(vocabulary.token_bytes).to_numpy()
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.empty(0, np.int32),
            np.zeros(1, np.int64),
        )

    def _learn(self, chunks: pa.StringArray) -> None:
        batches = (
            chunks.slice(start, _CHUNKS_PER_CALL)
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        )
        id_arrays = [np.empty(0, np.int32)]
        for batch in batches:
            words = batch.to_numpy(zero_copy_only=False).tolist()
            id_arrays.append(
                np.array(
                    self._tokenizer.encode_batch_fast([words], is_pretokenized=True)[
                        0
                    ].ids,
                    np.int32,
                )
            )
        ids = np.concatenate(id_arrays)
        chunk_ends = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]),
            np.cumsum(pc.binary_length(chunks).to_numpy()),
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + chunk_ends])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        chunks, text_offsets = _split_into_chunks(texts)
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        self._known = dict_encoded.dictionary
        self._learn(self._known[num_cached:])
        cache_indices = dict_encoded.indices[num_cached:].to_numpy()
        token_counts = np.diff(self._bounds)[cache_indices]
        return to_list_array(
            self._ids[ranges(self._bounds[cache_indices], token_counts)],
            sizes_to_offsets(token_counts)[text_offsets],
        )

    def offsets(self, texts: pa.Array, token_ids: pa.ListArray) -> pa.ListArray:
        data, text_offsets = _to_utf8_buffer(texts)
        chars_before = sizes_to_offsets(data & 0xC0 != 0x80)
        byte_offsets = sizes_to_offsets(self._token_sizes[token_ids.values.to_numpy()])
        list_offsets = token_ids.offsets.to_numpy()
        text_starts = np.repeat(chars_before[text_offsets[:-1]], np.diff(list_offsets))
        span_bounds = (
            chars_before[byte_offsets[:-1] + 1] - 1 - text_starts,
            chars_before[byte_offsets[1:]] - text_starts,
        )
        return to_list_array(
            pa.StructArray.from_arrays(
                [bound.astype(np.int32) for bound in span_bounds], ["start", "end"]
            ),
            list_offsets,
        )


def encode_text(
    text: Column,
    vocabulary: Vocabulary,
    offsets: bool = False,
    round_trip: bool = False,
) -> Column:
    """Tokenize a text, without truncation, into a struct with its `token_ids`. Null and empty texts have no tokens.

    `offsets` adds each token's `start, end` in code points; tokens that split a character each span the
    whole character. `round_trip` adds the `decoded` bytes of the ids, avoiding a second Python UDF call.
    Invalid UTF-8 is replaced with U+FFFD.
    """
    fields = ["token_ids ARRAY<INT>"]
    fields += ["offsets ARRAY<STRUCT<start: INT, end: INT>>"] * offsets + [
        "decoded BINARY"
    ] * round_trip

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in iter_text_slices(batches):
            arrays = {"token_ids": encoder.encode(texts)}
            if offsets:
                arrays["offsets"] = encoder.offsets(texts, arrays["token_ids"])
            if round_trip:
                arrays["decoded"] = vocabulary.bytes_of(arrays["token_ids"])
            yield pa.StructArray.from_arrays(list(arrays.values()), list(arrays))

    return F.arrow_udf(encode, ", ".join(fields))(F.make_valid_utf8(text))


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Count the tokens that `encode_text` produces, without sending their ids back to Spark."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in iter_text_slices(batches):
            yield encoder.encode(texts).value_lengths().cast(pa.int64())

    return F.arrow_udf(count, "BIGINT")(F.make_valid_utf8(text))


def decode_to_bytes(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to bytes. A null array is treated as empty, and a null or unknown id becomes U+FFFD."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.bytes_of, batches)

    return F.arrow_udf(decode, "BINARY")(token_ids)


def decode_to_text(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Return the result of `decode_to_bytes` as text. Partial characters at either end become U+FFFD."""
    return F.make_valid_utf8(decode_to_bytes(token_ids, vocabulary).cast("string"))
