"""Detect test set overlap in training documents and remove the matching spans or documents.

Texts are normalized to words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. A *window* is a word n-gram of a test item (13 words by default), or the whole item if
it is shorter. All window hashes are broadcast. Tasks hash each document window, look it up and
verify matches word by word, so the corpus is never shuffled and hash collisions do not affect the
result.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    array_union,
    col,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from candlewick.llm.buffers import (
    to_list_array,
    lengths_to_offsets,
    find_matching_indices,
    mix,
    offsets_to_row_indices,
    run_starts,
    sliced_udf,
    split_words,
    window_starts,
    lookup_word_ids,
    build_translation_table,
)
from candlewick.llm.documents import unwrap_documents, wrap_documents
from candlewick.llm.shipping import broadcast
from candlewick.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TRANSLATION_TABLE = build_translation_table(
    (string.digits + string.ascii_lowercase).encode() + bytes(range(128, 256))
)
_HITS_SCHEMA = "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    A document is contaminated if it has at least one match and matching windows cover at least
    ``min_hit_percent`` of its words.

    If the total item text exceeds ``broadcast_bytes``, items are broadcast in shards of about that
    size, with one pass over the corpus per shard. Sharding does not change the result.
    """

    window: int = 13
    min_hit_percent: int = 5
    broadcast_bytes: int = 32 << 20


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` per row.

    ``hit_words`` holds the zero-based positions of words inside any matching window. ``item_ids``
    holds the distinct ``item_id`` values of the matching items as sorted strings. Null text has no
    words, in both documents and items. Items with a null ID still match but are not listed. Rows
    are scanned independently, so duplicate rows and null document IDs are preserved.
    """
    return _with_contamination(docs.select("doc_id", "text"), "text", items, rule).drop(
        "text"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the rest unchanged."""
    scanned_df = _with_contamination(wrap_documents(docs), "document.text", items, rule)
    return unwrap_documents(scanned_df.filter(~col("contaminated")))


def remove_contaminated_spans(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove each matched word and its trailing separators from the text, keeping all rows."""
    scanned_df = _with_contamination(wrap_documents(docs), "document.text", items, rule)
    text = col("document.text")
    hits = col("hit_words")
    words = array_prepend(regexp_extract_all(text, lit(WORD_PATTERN), 0), "")
    indexed_segments = transform(
        zip_with(
            words,
            split(text, WORD_PATTERN),
            lambda word, separator: concat(word, separator),
        ),
        lambda segment, index: struct(index - 1, segment),
    )
    segment_map = map_from_entries(indexed_segments)
    hit_map = map_from_arrays(hits, hits)
    retained_segments = map_zip_with(
        segment_map, hit_map, lambda _, segment, hit: when(hit.isNull(), segment)
    )
    cleaned_text = when(
        size(hits) > 0, concat_ws("", map_values(retained_segments))
    ).otherwise(text)
    return unwrap_documents(scanned_df, text=cleaned_text)


class WindowIndex:
    """Index of test item windows, stored as word IDs from the items' vocabulary."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words, offsets = split_words(items["text"].combine_chunks(), _TRANSLATION_TABLE)
        self._vocabulary = words.unique()
        self._item_ids = items["item_id"].combine_chunks()
        word_ids = lookup_word_ids(words, self._vocabulary)
        word_to_item = offsets_to_row_indices(offsets)
        widths = np.minimum(np.diff(offsets), window)
        self._sets = []
        for width in np.unique(widths[widths > 0]).tolist():
            starts = window_starts(offsets, width)
            starts = starts[widths[word_to_item[starts]] == width]
            self._sets.append(_WindowSet(word_ids, starts, word_to_item[starts], width))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching item IDs for each text."""
        words, offsets = split_words(texts, _TRANSLATION_TABLE)
        word_ids = lookup_word_ids(words, self._vocabulary)
        word_to_text = offsets_to_row_indices(offsets)
        unknown_cumsum = lengths_to_offsets(word_ids < 0)
        is_hit = np.zeros(len(word_ids), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for window_set in self._sets:
            starts = window_starts(offsets, window_set.width)
            starts = starts[
                unknown_cumsum[starts] == unknown_cumsum[starts + window_set.width]
            ]
            starts, window_indices = window_set.match(word_ids, starts)
            for i in range(window_set.width):
                is_hit[starts + i] = True
            text_indices, window_indices = np.unique(
                [word_to_text[starts], window_indices], axis=1
            )
            match_indices, item_indices = window_set.items_of(window_indices)
            text_item_pairs.append(
                np.stack([text_indices[match_indices], item_indices])
            )
        hits = np.flatnonzero(is_hit)
        text_indices, item_indices = np.unique(np.hstack(text_item_pairs), axis=1)
        fields = [
            pa.array(np.diff(offsets)),
            to_list_array(
                (hits - offsets[word_to_text[hits]]).astype("i4"),
                np.searchsorted(hits, offsets),
            ),
            to_list_array(
                self._item_ids.take(item_indices),
                np.searchsorted(text_indices, range(len(offsets))),
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "hit_words", "item_ids"])


class _WindowSet:
    """Distinct windows of a single width, sorted by hash, with the items that contain each."""

    def __init__(
        self, word_ids: np.ndarray, starts: np.ndarray, items: np.ndarray, width: int
    ):
        self.width, self._numbers = width, word_ids
        hashes = mix(*self._words(word_ids, starts))
        order = np.argsort(hashes)
        is_group_start = run_starts(*self._words(word_ids, starts[order]))
        self._hashes = hashes[order[is_group_start]]
        self._starts = starts[order[is_group_start]].astype("i4")
        self._windows = np.cumsum(is_group_start) - 1
        self._items = items[order].astype("i4")

    def match(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions that match a window, and the index of each matched window."""
        candidates, window_indices = find_matching_indices(
            mix(*self._words(word_ids, starts)), self._hashes
        )
        candidate_words = self._words(word_ids, starts[candidates])
        is_match = np.equal(
            candidate_words, self._words(self._numbers, self._starts[window_indices])
        ).all(axis=0)
        return starts[candidates[is_match]], window_indices[is_match]

    def items_of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs of an index into ``windows`` and an item that contains that window."""
        query_indices, entry_indices = find_matching_indices(windows, self._windows)
        return query_indices, self._items[entry_indices]

    def _words(self, word_ids: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        return [word_ids[starts + offset] for offset in range(self.width)]


def _with_contamination(
    rows: DataFrame, text: str, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = items.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / rule.broadcast_bytes)
    empty_cols = {
        "hit_words": array().cast("array<int>"),
        "item_ids": array().cast("array<string>"),
    }
    rows = rows.withColumns(empty_cols)
    for shard in range(num_shards):
        shard_df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        index = broadcast(
            rows.sparkSession, WindowIndex(shard_df.toArrow(), rule.window)
        )
        hits = _find_hits(col(text), index)
        merged_cols = {
            name: sort_array(array_compact(array_union(name, hits[name])))
            for name in empty_cols
        }
        rows = rows.withColumns({"n_words": hits.n_words, **merged_cols})
        if shard + 1 < num_shards:
            rows = materialize(rows)
            index.unpersist()
    num_hits = size("hit_words").cast("long")
    meets_threshold = 100 * num_hits >= rule.min_hit_percent * col("n_words")
    return rows.withColumn("contaminated", (num_hits > 0) & meets_threshold)


def _find_hits(text: Column, index: Broadcast) -> Column:
    return sliced_udf(lambda texts: index.value.scan(texts), _HITS_SCHEMA)(text)
