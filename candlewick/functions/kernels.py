"""NumPy kernels that run on executors, over Arrow batches that Spark has already partitioned.

Each symbol's time series is passed as a single row of array columns.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORRELATION_SCHEMA = "symbol_a string, symbol_b string, days long, correlation double"


def correlate_tiles(series: pa.Table, tile_a: int, tile_b: int) -> pa.Table:
    """Correlate symbols in ``tile_a`` with later-sorting symbols in ``tile_b`` over common days."""
    series = series.sort_by("symbol")
    symbol_idx, days = _flatten_lists(series["days"].combine_chunks())
    calendar, day_idx = np.unique(days, return_inverse=True)
    ratios = np.full((len(series), len(calendar)), np.nan)
    ratios[symbol_idx, day_idx] = _flatten_lists(series["ratios"].combine_chunks())[1]

    tiles = series["tile"].to_numpy()
    idx_a, idx_b = np.nonzero(np.triu(np.outer(tiles == tile_a, tiles == tile_b), 1))
    counts = np.zeros(len(idx_a), np.int64)
    correlations = np.zeros(len(idx_a))
    for i in np.unique(idx_a):
        pair_mask = idx_a == i
        day_mask = ~np.isnan(ratios[i])
        other_ratios = ratios[np.ix_(idx_b[pair_mask], day_mask)]
        counts[pair_mask], correlations[pair_mask] = _pearson(
            ratios[i, day_mask], other_ratios
        )
    return pa.table(
        {
            "symbol_a": series["symbol"].take(idx_a),
            "symbol_b": series["symbol"].take(idx_b),
            "days": counts,
            "correlation": pa.array(correlations, mask=np.isnan(correlations)),
        }
    )


def gram_products(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sum of ``A @ A.T @ vectors``; ``A`` has one column per symbol."""
    products = np.zeros_like(vectors)
    for batch in batches:
        symbol_idx, days = _flatten_lists(batch["days"])
        day_idx = np.searchsorted(calendar, days)
        returns = _flatten_lists(batch["returns"])[1]
        for i, vector in enumerate(vectors.T):
            weights = np.bincount(symbol_idx, returns * vector[day_idx])
            products[:, i] += np.bincount(
                day_idx, returns * weights[symbol_idx], len(calendar)
            )
    yield pa.record_batch(
        {"day": calendar, **{f"v{i}": v for i, v in enumerate(products.T)}}
    )


def minhash_bands(sets: pa.Array, num_bands: int, band_size: int) -> pa.Array:
    """Compute one 64-bit LSH key per MinHash signature band for each non-empty set of integers."""
    tokens, token_idx = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    seeds = _splitmix64(np.arange(1, num_bands * band_size + 1, dtype=np.uint64))
    hashes = np.empty((len(tokens), len(seeds)), np.uint32)
    for row, token_hash in zip(hashes, _splitmix64(tokens.astype(np.uint64))):
        row[:] = _splitmix64(token_hash + seeds)

    band_keys = np.empty((len(sets), num_bands), np.uint64)
    end_offsets = np.cumsum(sets.value_lengths().to_numpy())
    for row, member_idx in zip(band_keys, np.split(token_idx, end_offsets[:-1])):
        row[:] = (
            _splitmix64(hashes[member_idx].min(axis=0) + seeds)
            .reshape(num_bands, band_size)
            .sum(axis=1)
        )
    offsets = np.arange(len(sets) + 1, dtype=np.int32) * num_bands
    return pa.ListArray.from_arrays(offsets, band_keys.view(np.int64).ravel())


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of parent row indices and values."""
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row_idx, lists.flatten().to_numpy()


def _pearson(series: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and Pearson correlation of ``series`` with each ``others`` row.

    The correlation is NaN if either series is constant. Both are shifted by their first common
    value, which keeps the sums small and makes a constant series exactly zero.
    """
    is_common = ~np.isnan(others)
    num_days = is_common.sum(axis=1)
    first_idx = is_common.argmax(axis=1)[:, None]
    with np.errstate(all="ignore"):
        x = np.where(is_common, series - series[first_idx], 0.0)
        y = np.where(
            is_common, others - np.take_along_axis(others, first_idx, axis=1), 0.0
        )
        sum_x, sum_y = x.sum(axis=1), y.sum(axis=1)
        norm_x = np.sqrt(np.einsum("ij,ij->i", x, x) - sum_x * sum_x / num_days)
        norm_y = np.sqrt(np.einsum("ij,ij->i", y, y) - sum_y * sum_y / num_days)
        comoment = np.einsum("ij,ij->i", x, y) - sum_x * sum_y / num_days
        return num_days, np.clip(comoment / (norm_x * norm_y), -1.0, 1.0)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
