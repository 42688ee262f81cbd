"""NumPy views of the Arrow batches that tasks receive.

Rows of unequal length are held as one flat array and its *bounds*: row ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Work arrays are several times the size of their text, so batches are taken a slice at a time.
SLICE_SIZE = 2 << 20
SPACE = ord(" ")


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], returns: str, size: int = SLICE_SIZE
) -> Callable[[Column | str], Column]:
    """A column function that gives ``function`` the :func:`slices` of a text or array column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in split_into_slices(batch, size):
                yield function(batch[rows])

    return arrow_udf(apply, returns)


def split_into_slices(values: pa.Array, size: int = SLICE_SIZE) -> list[slice]:
    """Ranges of whole rows that hold about ``size`` bytes or list items each."""
    starts = lengths_to_offsets(get_row_lengths(values))[:-1]
    cuts = np.flatnonzero(run_starts(starts // size)).tolist()
    return [slice(*ends) for ends in pairwise([*cuts, len(values)])]


def get_row_lengths(values: pa.Array) -> np.ndarray:
    """The items in each list or the bytes in each string; none in a null."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    return length(values).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive rows of these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """The indices at which ``width`` consecutive items of one row begin."""
    return spread(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and every row that differs from the one before in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and their bounds."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Bytes and their bounds as a binary array."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(items: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Items and their bounds as a list array."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), items)


def build_translation_table(word_bytes: bytes) -> bytes:
    """For :func:`split_words`: lower-cases A-Z, then blanks all bytes but the given ones."""
    return bytes(
        byte if byte in word_bytes else SPACE for byte in bytes(range(256)).lower()
    )


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts under a :func:`word_table`, and each text's bounds among them."""
    data, bounds = get_byte_buffers(texts)
    # A space before every text and after the last keeps words from running across texts.
    spaced = np.frombuffer(
        np.insert(data, bounds, SPACE).tobytes().translate(table), np.uint8
    )
    inside = spaced != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    words = to_binary_array(spaced[inside], lengths_to_offsets(ends - starts))
    return words, np.searchsorted(starts, bounds + np.arange(len(bounds)))


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Each word's index in the vocabulary, or -1."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def find_matching_indices(
    keys: np.ndarray, ordered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The indices of all equal values in ``keys`` and in the sorted array ``ordered``."""
    first = np.searchsorted(ordered, keys, "left")
    counts = np.searchsorted(ordered, keys, "right") - first
    return np.repeat(np.arange(len(keys)), counts), spread(first, counts)


def group_equal_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal rows together, and where in it each distinct row begins.

    Sorting by a hash is several times quicker, and is enough unless two of the hashes collide.
    """
    hashes = mix(*columns)
    order = np.argsort(hashes)
    firsts = np.flatnonzero(run_starts(*(column[order] for column in columns)))
    if not run_starts(hashes[order[firsts]]).all():
        order = np.lexsort(columns)
        firsts = np.flatnonzero(run_starts(*(column[order] for column in columns)))
    return order, firsts


def mix(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of integer columns, by the steps of the SplitMix64 finalizer."""
    hashes = np.full(len(columns[0]), 0x9E3779B97F4A7C15, np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64, copy=False)
        hashes ^= hashes >> np.uint64(30)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(27)
        hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))
