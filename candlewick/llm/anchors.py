"""Filter a corpus to the chunks that may contain a duplicate window, with no false negatives.

A *window* is a fixed number of consecutive bytes of a text. Its *anchor* is the minimum hash of the
n-grams it contains (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows have the
same anchor, and about ten adjacent windows share one. A window whose anchor occurs nowhere else is
therefore unique, and checking anchors takes a tenth as many records as checking every window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from candlewick.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    get_byte_buffers,
    run_starts,
    split_into_slices,
    spread,
)
from candlewick.llm.documents import identity
from candlewick.llm.packets import (
    Records,
    estimate_num_buckets,
    shuffle_records,
    read_shuffled_records,
    select,
)
from candlewick.scratch import materialize

NO_ID = np.iinfo(np.int64).max
WORD_BYTES = 8

# A span of consecutive windows with the same anchor; ``tag`` holds the anchor's low 32 bits.
_SPAN_DTYPE = np.dtype([("start", "i4"), ("tag", "u4"), ("windows", "u1")])
_MAX_WINDOWS = 255
# Approximate number of spans per chunk; the maximum is eight times this.
_SPAN_BATCH_FACTOR = 16
# Anchors that occur more often than this in a slice are assumed shared, regardless of owner.
_FREQUENCY_THRESHOLD = 16
_TEXT_SLICE_BYTES = 8 << 20
_CACHE_BLOCK_BYTES = 64 << 10


def owner() -> Column:
    """Return the ID that determines document precedence. Null IDs sort last."""
    return coalesce(col("doc_id").cast("long"), lit(NO_ID)).alias("owner")


def find_candidate_chunks(docs: DataFrame, window: int, scratch_dir: str) -> DataFrame:
    """Return chunks that cover every duplicate window.

    The output columns are ``tag``, ``identity``, ``owner``, ``start`` and ``bytes``. Each window
    belongs to at most one chunk. Chunk boundaries and tags are content-defined, so sorting by tag
    colocates the chunks of duplicates and near-duplicates.
    """
    spans_df = find_shared_windows(
        docs.select(owner(), lit(0).alias("start"), "text"), window
    )
    joined_df = docs.select(identity(), owner(), "text").join(
        materialize(spans_df, scratch_dir), "owner"
    )
    key_ddl = joined_df.select("identity", "owner").schema.toDDL()
    return joined_df.mapInArrow(
        partial(_pieces, window), f"tag long, {key_ddl}, start int, bytes binary"
    )


def find_shared_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each ``owner`` with ``marks`` covering all windows it shares with another owner.

    The marks may include false positives. An owner may have multiple ``text`` rows, with byte
    positions counted from each row's ``start``.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = estimate_num_buckets(
        2 * total_bytes // (window - _get_gram_length(window) + 2)
    )
    by_anchor = shuffle_records(
        texts, partial(_build_anchor_records, window), ["anchor", "copy"], num_buckets
    )
    by_owner = shuffle_records(
        by_anchor, _filter_shared_records, ["owner"], num_buckets
    )
    return by_owner.applyInArrow(_encode_marked_spans, "owner long, marks binary")


def decode_marked_spans(marks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the marked spans (a ``start`` and a ``windows`` count) and the row index of each."""
    packed, offsets = get_byte_buffers(marks)
    return np.frombuffer(packed.tobytes(), _SPAN_DTYPE), offsets_to_row_indices(
        offsets // _SPAN_DTYPE.itemsize
    )


def pack_leading_bytes(data: np.ndarray, num_bytes: int = WORD_BYTES) -> np.ndarray:
    """Pack the next ``num_bytes`` bytes at each position into an integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=1)
    return words & np.uint64((1 << 8 * num_bytes) - 1)


def _get_gram_length(window: int) -> int:
    """Return the length of the hashed n-grams, long enough to make chance matches unlikely."""
    return max(3 * window // 5, 1)


def _get_run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Return each element's offset from the start of its run."""
    indices = np.arange(len(is_start))
    return indices - np.maximum.accumulate(indices * is_start)


def _build_anchor_records(window: int, batch: pa.RecordBatch) -> Iterator[Records]:
    """Yield one record per span, salting those already ``known`` to be shared with their rank."""
    for row_slice in split_into_slices(batch["text"], _TEXT_SLICE_BYTES):
        docs = batch[row_slice]
        parts = [
            _compute_anchor_spans(docs[block], window)
            for block in split_into_slices(docs["text"], _CACHE_BLOCK_BYTES)
        ]
        records = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
        is_shared, ranks = _compare(records, np.zeros(len(records["anchor"]), np.int32))
        yield {
            **records,
            "known": is_shared.astype(np.int32),
            "copy": ranks * is_shared,
        }


def _compare(
    records: Records, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each record's anchor is shared, and the record's rank within that anchor."""
    order = np.argsort(records["anchor"])
    is_group_start = run_starts(records["anchor"][order])
    sorted_ranks = _get_run_offsets(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    owner_changed = run_starts(records["owner"][order]) & ~is_group_start
    is_group_shared = np.zeros(len(order), bool)
    is_group_shared[
        group_ids[
            owner_changed
            | (sorted_ranks >= _FREQUENCY_THRESHOLD)
            | (known_shared[order] > 0)
        ]
    ] = True
    is_shared = np.empty(len(order), bool)
    ranks = np.empty(len(order), np.int32)
    is_shared[order], ranks[order] = is_group_shared[group_ids], sorted_ranks
    return is_shared, ranks


def _compute_anchor_spans(docs: pa.RecordBatch, window: int) -> Records:
    data, offsets = get_byte_buffers(docs["text"])
    gram_length = _get_gram_length(window)
    step = min(gram_length, WORD_BYTES)
    grams_per_window = window - gram_length + 1
    words = pack_leading_bytes(np.concatenate([data, np.zeros(window, np.uint8)]), step)
    hashes = np.zeros(len(data) + grams_per_window, np.uint64)
    for word_offset in [*range(0, gram_length - step, step), gram_length - step]:
        hashes += words[word_offset : word_offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    covered = 1
    while covered < grams_per_window:
        shift = min(covered, grams_per_window - covered)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        covered = covered + shift

    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = run_starts(hashes)
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    for long_span in np.flatnonzero(np.diff(boundaries) > _MAX_WINDOWS):
        is_boundary[
            boundaries[long_span] : boundaries[long_span + 1] : _MAX_WINDOWS
        ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    row_indices = offsets_to_row_indices(np.searchsorted(boundaries, offsets))
    records = {
        "anchor": (hashes[starts] & np.uint64((1 << 48) - 1)).view(np.int64),
        "owner": docs["owner"].to_numpy()[row_indices],
        "start": (
            starts - offsets[row_indices] + docs["start"].to_numpy()[row_indices]
        ).astype(np.int32),
        "windows": np.diff(boundaries).astype(np.int32),
    }
    return select(records, starts < start_limits[row_indices])


def _filter_shared_records(packets: pa.Table) -> Iterator[Records]:
    records = read_shuffled_records(packets)
    shared_records = select(records, _compare(records, records.pop("known"))[0])
    span_fields = {name: shared_records[name] for name in ("owner", "start", "windows")}
    yield {**span_fields, "tag": shared_records["anchor"].astype(np.uint32)}


def _encode_marked_spans(packets: pa.Table) -> pa.Table:
    records = read_shuffled_records(packets)
    records = select(records, np.argsort(records["owner"]))
    spans = np.rec.fromarrays(
        [records[name] for name in _SPAN_DTYPE.names], _SPAN_DTYPE
    )
    owner_starts = np.flatnonzero(run_starts(records["owner"]))
    offsets = np.append(owner_starts, len(spans)) * _SPAN_DTYPE.itemsize
    packed = to_binary_array(np.frombuffer(spans.tobytes(), np.uint8), offsets)
    return pa.table({"owner": records["owner"][owner_starts], "marks": packed})


def _pieces(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in split_into_slices(batch["text"]):
            docs = batch[row_slice]
            data, offsets = get_byte_buffers(docs["text"])
            spans, row_indices = decode_marked_spans(docs["marks"])

            # Texts with the same ID receive each other's spans, so clip spans to the text length.
            starts = offsets[row_indices] + spans["start"]
            ends = np.minimum(
                starts + spans["windows"], offsets[row_indices + 1] - window + 1
            )
            order = np.flatnonzero(starts < ends)
            order = order[np.argsort(starts[order])]
            starts = starts[order]
            ends = ends[order]
            row_indices = row_indices[order]
            tags = spans["tag"][order]

            is_chunk_start = (
                (starts != np.roll(ends, 1))
                | (tags % _SPAN_BATCH_FACTOR == 0)
                | run_starts(row_indices)
            )
            chunk_starts = np.flatnonzero(
                _get_run_offsets(is_chunk_start) % (8 * _SPAN_BATCH_FACTOR) == 0
            )
            lengths = np.add.reduceat(ends - starts, chunk_starts) + window - 1
            starts = starts[chunk_starts]
            row_indices = row_indices[chunk_starts]
            yield pa.record_batch(
                {
                    "tag": np.minimum.reduceat(tags, chunk_starts).astype(np.int64),
                    "identity": docs["identity"].take(row_indices),
                    "owner": docs["owner"].take(row_indices),
                    "start": (starts - offsets[row_indices]).astype(np.int32),
                    "bytes": to_binary_array(
                        data[spread(starts, lengths)], lengths_to_offsets(lengths)
                    ),
                }
            )
