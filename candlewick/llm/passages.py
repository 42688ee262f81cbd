"""Exact substring deduplication: remove passages that also occur in a document with a smaller id.

:mod:`~candlewick.llm.anchors` filters out text that cannot be duplicated, and
:mod:`~candlewick.llm.suffix_ranks` sorts the suffixes of the rest. Hash collisions only add work:
removal is decided by comparing suffix ranks, so the result is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from candlewick.llm.anchors import find_candidate_chunks
from candlewick.llm.buffers import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_row_lengths,
    offsets_to_row_indices,
    get_byte_buffers,
)
from candlewick.llm.documents import identity
from candlewick.llm.suffix_ranks import find_duplicate_windows
from candlewick.scratch import materialize, temporary_folder

_REMOVAL_RESULT_SCHEMA = (
    "struct<spans: array<struct<start: int, end: int>>, kept: binary>"
)


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans``, ``kept`` bytes and ``text``.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs in a document
    with a smaller id. Spans are the maximal removed ranges, as zero-based, end-exclusive byte
    offsets. Where a span splits a character, ``text`` contains U+FFFD. Null text is treated as
    empty. Repeats within one document or between equal ids are kept, so duplicate rows get the
    same result. Null ids sort last.
    """
    if min_bytes < 1:
        raise ValueError(f"A passage has at least one byte, not {min_bytes}")
    with temporary_folder(docs.sparkSession, "passages") as folder:
        chunks = materialize(find_candidate_chunks(docs, min_bytes, folder), folder)
        runs = find_duplicate_windows(chunks, min_bytes, folder)
        sorted_runs = sort_array(collect_set(struct("start", "end"))).alias("runs")
        runs_by_doc = materialize(runs.groupBy("identity").agg(sorted_runs))
    removal_result = arrow_udf(_remove_spans, _REMOVAL_RESULT_SCHEMA)(
        "text", "runs"
    ).alias("cut")
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    with_runs = docs.select(identity(), "text").join(runs_by_doc, "identity", "left")
    deduplicated = with_runs.select("identity.doc_id", n_bytes, removal_result).select(
        "doc_id", "n_bytes", "cut.*"
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
    data, offsets = get_byte_buffers(texts)
    rows = offsets_to_row_indices(lengths_to_offsets(get_row_lengths(runs)))
    starts, ends = (
        offsets[rows] + field.to_numpy() for field in runs.flatten().flatten()
    )
    ends = np.maximum.accumulate(ends)
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts, ends, rows = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        rows[is_span_start],
    )

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    relative_bounds = [
        (bound - offsets[rows]).astype(np.int32) for bound in (starts, ends)
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), span_offsets
    )
    return pa.StructArray.from_arrays([spans, kept_bytes], ["spans", "kept"])
