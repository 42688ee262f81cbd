"""Tests for byte-level BPE: parity with tiktoken and Hugging Face tokenizers, and round trips."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlewick.llm import queries
from candlewick.llm.bpe import ByteLevelBpe, decode_tokens, encode_texts
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    documents,
    make_edge_case_corpus,
    read_sample_documents,
    sha256,
    write_folder,
)

pytestmark = pytest.mark.usefixtures("bpe")

# Pre-tokenization regex used with the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000'stelv1é€—あ😀."
)


def get_vocabulary_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def build_reference_encoding(name):
    lines = map(bytes.split, get_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encode():
    return build_reference_encoding(queries.RANK_FILE).encode_ordinary


def test_query_matches_tiktoken(spark, sample_folder, tmp_path, encode):
    rows = make_edge_case_corpus(
        *(text for _, text in read_sample_documents(sample_folder))
    )
    result = queries.bpe_round_trip(
        spark, write_folder(tmp_path, documents=make_document_table(rows))
    )
    ids = {doc_id: encode(text or "") for doc_id, text in rows}
    assert collect_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == {
        doc_id: (
            len(ids[doc_id]),
            sha256(" ".join(map(str, ids[doc_id]))),
            sha256(text or ""),
        )
        for doc_id, text in rows
    }


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
def test_word_splitting_does_not_change_tokens(bpe, encode, texts):
    assert bpe.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(encode, texts)
    )


@settings(deadline=None)
@given(texts=st.lists(st.text(), max_size=5))
def test_arbitrary_text_round_trips(bpe, texts):
    decoded = bpe.decode(bpe.encode(pa.array(texts, pa.string())))
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_alternate_rank_file_matches_tiktoken():
    name = "byte_bpe_multi_50k.tiktoken"
    texts = EDGE_CASE_TEXTS[1:]
    ids = ByteLevelBpe.from_rank_file(get_vocabulary_path(name)).encode(pa.array(texts))
    assert ids.to_pylist() == list(
        map(build_reference_encoding(name).encode_ordinary, texts)
    )


def test_multi_space_tokens_at_text_boundaries():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"  ": 256, b" a": 257}
    ids = ByteLevelBpe(ranks).encode(pa.array(["a  ", "a", " ", "a   a", "", " "]))
    assert ids.to_pylist() == [[97, 256], [97], [32], [97, 256, 257], [], [32]]


def test_offsets_match_reference_tokenizer_on_full_texts(spark, bpe):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    for row in encode_texts(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), bpe
    ).collect():
        assert (
            list(zip(row.tokens.starts, row.tokens.ends))
            == tokenizer.encode(row.text or "").offsets
        )


def test_decodes_character_split_across_tokens(spark, bpe, encode):
    ids = encode("😀")
    assert len(ids) == 2
    rows = [(0, ids), (1, ids[:1]), (2, None), (3, [-1, None, 10**6])]
    decoded = decode_tokens(
        spark.createDataFrame(rows, "id int, ids array<int>"), bpe, "ids"
    )
    assert collect_by_id(decoded, "decoded_bytes", "decoded") == {
        0: ("😀".encode(), "😀"),
        1: ("😀".encode()[:3], "\ufffd"),
        2: (b"", ""),
        3: ("\ufffd".encode() * 3, "\ufffd" * 3),
    }


def test_invalid_utf8_is_replaced(spark, bpe, encode):
    invalid_df = spark.sql("SELECT CAST(x'61ff62' AS string) AS text")
    assert encode_texts(invalid_df, bpe).first().tokens.ids == encode("a\ufffdb")


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (1, "a"), (1, "a")]])
def test_encoding_preserves_rows_and_other_columns(spark, bpe, rows):
    docs = documents(spark, rows, clashing=True)
    assert collect_sorted_rows(
        encode_texts(docs, bpe), "doc_id", "text", "kept"
    ) == collect_sorted_rows(docs, "doc_id", "text", "kept")


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="Every single byte"):
        ByteLevelBpe({b"a": 0})
