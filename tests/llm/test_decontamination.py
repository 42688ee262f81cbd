"""Tests for benchmark decontamination, compared with a brute-force n-gram search."""

import re
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from candlewick.llm import decontamination, queries
from candlewick.llm.decontamination import (
    ContaminationRule,
    WindowIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    make_document_table,
    documents,
    lower_ascii,
    make_edge_case_corpus,
    generate_text,
    read_sample_documents,
    sha256,
    write_folder,
)

PASSAGE = generate_text("item", 20)
EDGE_CASE_ITEMS = [
    (900, "Two, words!"),
    (1000, "ONE"),
    (901, None),
    (902, "?!"),
    (903, "b c a"),
]


def make_item_table(items):
    records = [{"item_id": item_id, "text": text} for item_id, text in items]
    return pa.Table.from_pylist(
        records, pa.schema({"item_id": "int64", "text": "string"})
    )


def reference_hits(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(str(item_id))
    widths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        digest = sha256(",".join(sorted(matched_ids)))
        yield doc_id, len(words), len(hit_positions), len(
            matched_ids
        ), digest, contaminated


def test_query_matches_brute_force_search(spark, sample_folder, tmp_path):
    sample_items = pq.read_table(f"{sample_folder}/benchmark.parquet")
    items = [
        *collect_sorted_rows(sample_items),
        *EDGE_CASE_ITEMS,
        (99, PASSAGE),
        (99, PASSAGE),
        (100, PASSAGE),
    ]
    near_threshold = [
        f"{PASSAGE.upper()}: {generate_text(1, n_filler_words)}"
        for n_filler_words in (380, 381)
    ]
    too_short = " ".join(PASSAGE.split()[:12])
    sample_texts = [text for _, text in read_sample_documents(sample_folder)]
    rows = make_edge_case_corpus(
        *near_threshold, too_short, PASSAGE.partition(too_short)[2], *sample_texts
    )

    folder = write_folder(
        tmp_path, documents=make_document_table(rows), benchmark=make_item_table(items)
    )
    expected = list(reference_hits(rows, items))
    assert (
        collect_sorted_rows(queries.benchmark_contamination(spark, folder)) == expected
    )
    assert 10 < sum(row[-1] for row in expected) < len(expected) / 2


def test_sharded_benchmark_matches_single_broadcast(spark):
    items = spark.createDataFrame(
        make_item_table((n, generate_text(n, 14)) for n in range(12))
    )
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 14)} and {generate_text(n + 1, 14)}")
            for n in range(14)
        ],
    )
    sharded_result = find_contamination(
        docs, items, ContaminationRule(broadcast_bytes=400)
    )
    assert collect_sorted_rows(sharded_result) == collect_sorted_rows(
        find_contamination(docs, items)
    )


def test_hash_collisions_do_not_cause_false_positives():
    texts = pa.array([generate_text(n, 15) for n in range(4)])
    items = [("a", generate_text(1, 14))]
    items = pa.table(list(zip(*items)), ["item_id", "text"])
    with patch.object(
        decontamination, "mix", lambda first, *_: np.zeros(len(first), np.uint64)
    ):
        hits = WindowIndex(items, 13).scan(texts)
    assert hits.field("hit_words").to_pylist() == [[], list(range(14)), [], []]


def test_removes_contaminated_spans(spark):
    items = spark.createDataFrame(make_item_table([(None, PASSAGE)]))
    texts = [
        f" Kept é.\n{PASSAGE.title()}!\nKept too, {PASSAGE}",
        "Clean, all of it.",
        "",
        None,
    ]
    cleaned = remove_contaminated_spans(
        documents(spark, enumerate(texts), clashing=True), items
    )
    assert collect_by_id(cleaned, "text") == dict(
        enumerate([" Kept é.\nKept too, ", *texts[1:]])
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    items = spark.createDataFrame(make_item_table([(1, PASSAGE)]))
    rows = [(1, "a"), (1, "a"), (1, PASSAGE), (None, None), (None, PASSAGE)]
    docs = documents(spark, rows, clashing=True)
    clean_docs = docs.filter(~docs.text.eqNullSafe(PASSAGE))
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        clean_docs
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, items.limit(0))
    ) == collect_sorted_rows(docs)
    assert drop_contaminated(documents(spark, []), items).collect() == []
