"""Byte-level BPE encoding and decoding over Arrow batches, with character offsets.

The tokenizers library merges characters rather than bytes, so each byte is mapped to a printable
character. A token can therefore contain part of a multi-byte character. Decoding reverses the
mapping and concatenates all token bytes before reading them as UTF-8, which restores split
characters.
"""

import base64
from collections.abc import Mapping
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from candlewick.llm.buffers import (
    SPACE,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_row_lengths,
    get_byte_buffers,
    run_starts,
    sliced_udf,
)
from candlewick.llm.shipping import broadcast

_TOKENS_SCHEMA = "ids: array<int>, starts: array<int>, ends: array<int>"

# Printable bytes map to themselves. The rest map to consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHARACTER = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Lookup table of the bytes that can start a Unicode whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
)

# Larger slices benefit more from word deduplication.
_TEXT_SLICE_BYTES = 8 << 20
_BYTES_PER_CALL = 2 << 10


class ByteLevelBpe:
    """Byte-level BPE tokenizer with a fixed vocabulary mapping token bytes to merge ranks.

    Uses the standard byte-level pre-tokenization, which splits text into contractions and runs of
    letters, digits, other symbols or whitespace. There are no special tokens.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("The ranks must count from 0 without gaps")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte must be a token")
        sorted_tokens = sorted(ranks, key=ranks.get)
        token_strings = [
            token.decode("latin-1").translate(BYTE_TO_CHARACTER)
            for token in sorted_tokens
        ]
        vocabulary = {token: rank for rank, token in enumerate(token_strings)}
        candidate_pairs = (
            (token[:i], token[i:])
            for token in token_strings
            for i in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in candidate_pairs
            if left in vocabulary and right in vocabulary
        ]
        self._tokenizer = Tokenizer(BPE(vocabulary, merges, ignore_merges=True))
        self._tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)

        token_bytes = [
            token.translate(CHARACTER_TO_BYTE).encode("latin-1")
            for token in token_strings
        ]
        self.size = len(token_bytes)
        self._bytes = pa.array([*token_bytes, "\N{REPLACEMENT CHARACTER}".encode()])
        self._lengths = get_row_lengths(self._bytes)
        self._characters = np.array(
            [sum(map(_is_utf8_start_byte, token)) for token in token_bytes], "i4"
        )
        self._continues = np.array(
            [not _is_utf8_start_byte(token[0]) for token in token_bytes]
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Self:
        """Load a tokenizer from a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, tokenizing each distinct word only once.

        A space followed by non-whitespace always starts a new token, so splitting the texts into
        words at those positions does not change the result.
        """
        data, offsets = get_byte_buffers(texts)
        is_boundary = _find_word_starts(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def encode_with_offsets(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs and the code point range that each token overlaps in its text."""
        id_lists = self.encode(texts)
        ids = id_lists.flatten().to_numpy()
        token_counts = get_row_lengths(id_lists)
        row_offsets = lengths_to_offsets(token_counts)
        char_counts = self._characters[ids]
        char_offsets = lengths_to_offsets(char_counts).astype(np.int32)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[row_offsets[:-1]], token_counts
        )
        starts = ends - char_counts - self._continues[ids]
        fields = [
            id_lists,
            to_list_array(starts, row_offsets),
            to_list_array(ends, row_offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "starts", "ends"])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes. Null or unknown IDs decode to U+FFFD."""
        ids = id_lists.flatten().fill_null(self.size).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, token_offsets = get_byte_buffers(self._bytes.take(lookup_ids))
        return to_binary_array(
            data, token_offsets[lengths_to_offsets(get_row_lengths(id_lists))]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs, concatenating words where safe to save tokenizer calls."""
        data, offsets = get_byte_buffers(words)
        is_chunk_boundary = ~_find_word_starts(data, offsets)[offsets] | run_starts(
            offsets // _BYTES_PER_CALL
        )
        chunks = (
            to_binary_array(data, offsets[is_chunk_boundary])
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        encodings = (self._tokenizer.encode(chunk).ids for chunk in chunks)
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
        )


def encode_texts(df: DataFrame, bpe: ByteLevelBpe, text_col: str = "text") -> DataFrame:
    """Add a ``tokens`` struct column with the arrays ``ids``, ``starts`` and ``ends``.

    Offsets are zero-based, end-exclusive code point positions; tokens that share a character each
    span all of it. Null or empty text has no tokens, and invalid UTF-8 is replaced with U+FFFD.
    Rows are encoded independently and keep their other columns; an existing ``tokens`` column is
    overwritten.
    """
    broadcast_bpe = broadcast(df.sparkSession, bpe)
    encode_udf = sliced_udf(
        lambda texts: broadcast_bpe.value.encode_with_offsets(texts),
        f"struct<{_TOKENS_SCHEMA}>",
        _TEXT_SLICE_BYTES,
    )
    return df.withColumn("tokens", encode_udf(make_valid_utf8(text_col)))


def encode_and_decode(df: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Encode like :func:`encode_texts`, adding ``decoded_bytes`` to the struct in the same pass."""
    broadcast_bpe = broadcast(df.sparkSession, bpe)

    def round_trip(texts: pa.Array) -> pa.Array:
        tokens = pa.RecordBatch.from_struct_array(
            broadcast_bpe.value.encode_with_offsets(texts)
        )
        decoded = broadcast_bpe.value.decode(tokens["ids"])
        return tokens.append_column("decoded_bytes", decoded).to_struct_array()

    round_trip_udf = sliced_udf(
        round_trip,
        f"struct<{_TOKENS_SCHEMA}, decoded_bytes: binary>",
        _TEXT_SLICE_BYTES,
    )
    return df.withColumn("tokens", round_trip_udf(make_valid_utf8("text")))


def decode_tokens(
    df: DataFrame, bpe: ByteLevelBpe, ids_col: str = "tokens.ids"
) -> DataFrame:
    """Add ``decoded_bytes`` and ``decoded`` columns, overwriting any with the same names.

    A null list decodes to an empty value. If the IDs start or end mid-character, ``decoded_bytes``
    keeps the partial bytes and ``decoded`` replaces them with U+FFFD.
    """
    broadcast_bpe = broadcast(df.sparkSession, bpe)
    decode_udf = sliced_udf(
        lambda id_lists: broadcast_bpe.value.decode(id_lists), "binary"
    )
    decoded_text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return df.withColumn("decoded_bytes", decode_udf(ids_col)).withColumn(
        "decoded", decoded_text
    )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces guaranteed to be followed by non-whitespace in the same text."""
    is_start = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == SPACE)
    is_start[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[data[space_indices + 1]]
    is_start[offsets - 1] = False
    return is_start


def _is_utf8_start_byte(byte: int) -> bool:
    return byte & 0xC0 != 0x80
