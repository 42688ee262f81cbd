"""Test repeated passage removal against a brute-force index of all byte windows."""

import math
import random
from itertools import groupby

import pytest

from candlewick.llm import packets, queries
from candlewick.llm.passages import remove_repeated_passages
from candlewick.session import setting
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_document_table,
    documents,
    make_edge_case_corpus,
    generate_text,
    read_sample_documents,
    sha256,
    write_folder,
)


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Shrink Arrow batches and buckets so that most repeats cross their boundaries."""
    monkeypatch.setattr(packets, "RECORDS_PER_BUCKET", 50_000)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "23"):
        yield


def reference_cuts(rows, window_size):
    """Yield each row's ID, size in bytes, removed spans and remaining bytes."""
    ranked_texts = [
        (math.inf if key is None else key, (text or "").encode()) for key, text in rows
    ]
    first_rank = {}
    for rank, data in sorted(ranked_texts):
        for offset in range(len(data) - window_size + 1):
            first_rank.setdefault(data[offset : offset + window_size], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if first_rank[data[offset : offset + window_size]] < rank:
                removal_mask[offset : offset + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], remaining


def collect_cuts(docs, *args):
    return [tuple(row[:4]) for row in remove_repeated_passages(docs, *args).collect()]


def test_query_matches_brute_force(spark, sample_folder, tmp_path, small_blocks):
    passage = generate_text("shared", 40)
    edge_cases = [
        passage[:50],
        f"<{passage[:49]}>",
        f"<{passage[:50]}>",
        passage[1:51] * 3,
        "x" * 700,
    ]
    rows = make_edge_case_corpus(
        *edge_cases, *(text for _, text in read_sample_documents(sample_folder)[:400])
    )
    folder = write_folder(tmp_path, documents=make_document_table(rows))
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining))
        for doc_id, size, spans, remaining in reference_cuts(rows, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


@pytest.mark.parametrize("window", [5, 11, 70])
def test_small_alphabet_with_null_negative_and_duplicate_ids(
    spark, small_blocks, window
):
    rng = random.Random(window)
    alphabet = ["a", "b", "\0", "é", "ab" * (window // 4)] if window > 8 else "abcdef\0"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(150)]
    rows = [(rng.choice([None, -(2**40), *range(60)]), text) for text in texts]
    rows += rows[:5]
    docs = documents(spark, rows, clashing=True)
    assert_same_rows(collect_cuts(docs, window), list(reference_cuts(rows, window)))


def test_span_splitting_multibyte_character(spark):
    docs = documents(spark, [(1, "abcdé"), (2, "abcdè!")])
    row = remove_repeated_passages(docs, 5).filter("doc_id = 2").first()
    assert (row.spans, row.kept, row.text) == ([(0, 5)], b"\xa8!", "\ufffd!")


def test_empty_input(spark):
    assert collect_cuts(documents(spark, [])) == []
