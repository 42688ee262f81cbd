"""Exact Hamming distance search over 64-bit fingerprints, using the general pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into ``m``
partitions and assign each a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, two fingerprints within ``distance`` are within the threshold in at least one
partition. Any such allocation finds all edges, so each fingerprint uses the one with the lowest
estimated cost.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from candlewick.frames import broadcast_if_small, skew_join
from candlewick.llm.buffers import get_row_lengths, split_into_slices
from candlewick.scratch import materialize

FINGERPRINT_BITS = 64
# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 10
# Above this many fingerprints, a third of the bits is too short a key, so use two partitions.
LARGE_FINGERPRINT_COUNT = 1 << 26

_BLOCK_BITS = 11
_PROBES_PER_BATCH = 1 << 18
_BUCKET_COLUMNS = ["part", "key"]


@dataclass(frozen=True)
class BitPartition:
    """A subset of the bits, split into blocks narrow enough to build a full histogram for each.

    ``nearby[b][v, d]`` is the fraction of fingerprints whose block ``b`` is at Hamming distance
    ``d`` from ``v``.
    """

    blocks: list[list[int]]
    nearby: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        """The bit positions in this partition."""
        return [bit for block in self.blocks for bit in block]

    @property
    def mask(self) -> np.int64:
        """The bitmask that selects this partition's bits."""
        return np.uint64(sum(1 << bit for bit in self.bits)).view(np.int64)

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of this partition's bits."""
        bit_values = [1 << bit for bit in self.bits]
        sizes = range(threshold + 1)
        masks = [
            sum(subset) for size in sizes for subset in combinations(bit_values, size)
        ]
        return np.array(masks, np.uint64).view(np.int64)

    def costs(self, fingerprints: np.ndarray, num_fingerprints: int) -> np.ndarray:
        """Estimate each fingerprint's candidate and probe cost at each threshold from -1 up."""
        first_block, *other_blocks = (
            table[_extract_block_values(fingerprints, block)]
            for block, table in zip(self.blocks, self.nearby)
        )
        freqs, distances = first_block, range(first_block.shape[1])
        for block_freqs in other_blocks:
            convolved = [
                (freqs[:, : d + 1] * block_freqs[:, d::-1]).sum(axis=1)
                for d in distances
            ]
            freqs = np.column_stack(convolved)
        probe_counts = np.array([math.comb(len(self.bits), d) for d in distances])
        return np.pad(
            np.cumsum(num_fingerprints * freqs + PROBE_COST * probe_counts, axis=1),
            [(0, 0), (1, 0)],
        )


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    *,
    parts: int | None = None,
    tile_size: int = 1024
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values within Hamming ``distance``.

    The edges form the same connected components as the full set of matching pairs. Skewed buckets
    are split into tiles of about ``tile_size``, and each task emits only a spanning forest of its
    verified pairs. Neither this nor the number of ``parts`` affects the components.
    """
    fingerprints = fingerprints.select("fingerprint")
    num_fingerprints = fingerprints.count()
    parts = parts or (3 if num_fingerprints <= LARGE_FINGERPRINT_COUNT else 2)
    partitions = plan_partitions(fingerprints, num_fingerprints, parts, distance)

    keys = [
        col("fingerprint").bitwiseAND(int(partition.mask)) for partition in partitions
    ]
    members = fingerprints.select(
        "fingerprint", posexplode(array(*keys)).alias(*_BUCKET_COLUMNS)
    )
    bucket_sizes = members.groupBy(*_BUCKET_COLUMNS).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = broadcast_if_small(
        materialize(bucket_sizes.filter(col("tiles") > 1))
    )
    tile_count = coalesce("tiles", lit(1))
    tiles = (
        members.join(skewed_buckets, _BUCKET_COLUMNS, "left")
        .groupBy(
            *_BUCKET_COLUMNS, pmod(xxhash64("fingerprint"), tile_count).alias("tile")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    probes = (
        fingerprints.mapInArrow(
            lambda batches: _generate_probes(batches, partitions, num_fingerprints),
            "fingerprint long, part int, key long",
        )
        .join(skewed_buckets, _BUCKET_COLUMNS, "left")
        .withColumn("tile", explode(sequence(lit(0), tile_count - 1)))
    )

    def is_edge(candidate: Column) -> Column:
        query = col("fingerprint")
        return (candidate < query) & (
            bit_count(candidate.bitwiseXOR(query)) <= distance
        )

    matched = skew_join(probes, tiles, [*_BUCKET_COLUMNS, "tile"]).filter(
        exists("members", is_edge)
    )
    verified = matched.select(
        "fingerprint", F.filter("members", is_edge).alias("neighbours")
    )
    return verified.mapInArrow(_build_spanning_forests, "fingerprint long, other long")


def plan_partitions(
    fingerprints: DataFrame, num_fingerprints: int, parts: int, distance: int
) -> list[BitPartition]:
    """Group the bits into partitions and compute block value frequencies over all fingerprints."""
    cooccurrence = _sum_batch_counts(
        fingerprints, _count_bit_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
    ) / max(num_fingerprints, 1)
    layout = [
        [
            group[start : start + _BLOCK_BITS]
            for start in range(0, len(group), _BLOCK_BITS)
        ]
        for group in group_bits(
            cooccurrence.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS), parts
        )
    ]
    blocks = [block for part_blocks in layout for block in part_blocks]
    num_values = 1 << _BLOCK_BITS

    def count_values(batch: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_extract_block_values(batch, b), minlength=num_values)
                for b in blocks
            ]
        )

    counts = _sum_batch_counts(fingerprints, count_values, len(blocks) * num_values)
    freqs = iter(counts.reshape(len(blocks), num_values) / max(num_fingerprints, 1))
    return [
        BitPartition(
            part_blocks,
            [_sum_frequencies_by_distance(next(freqs), distance) for _ in part_blocks],
        )
        for part_blocks in layout
    ]


def group_bits(cooccurrence: np.ndarray, parts: int) -> list[list[int]]:
    """Cluster correlated bits into evenly sized groups, given their pairwise co-occurrence rates.

    This makes the groups nearly independent, so a fingerprint that is common in one group is
    likely to be rare in another, where it can spend its threshold budget instead.
    """
    covariance = cooccurrence - np.outer(np.diag(cooccurrence), np.diag(cooccurrence))
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining in range(parts, 0, -1):
        size = math.ceil(len(unassigned) / remaining)
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming, one row per partition.

    ``costs[p][f, t + 1]`` is the cost of threshold ``t`` in partition ``p`` for fingerprint ``f``.
    The values ``t + 1`` must sum to the index of the last column.
    """
    min_costs, choices, budget = costs[0], [], costs[0].shape[1] - 1
    for cost in costs[1:]:
        splits = [
            cost[:, : spent + 1] + min_costs[:, spent::-1]
            for spent in range(budget + 1)
        ]
        choices.append(np.column_stack([split.argmin(axis=1) for split in splits]))
        min_costs = np.column_stack([split.min(axis=1) for split in splits])
    remaining = np.full(len(min_costs), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(len(min_costs)), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    partitions: list[BitPartition],
    num_fingerprints: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        thresholds = allocate_thresholds(
            [p.costs(fingerprints, num_fingerprints) for p in partitions]
        )
        for part, (partition, part_thresholds) in enumerate(
            zip(partitions, thresholds)
        ):
            for threshold in np.unique(part_thresholds[part_thresholds >= 0]):
                queries = fingerprints[part_thresholds == threshold]
                flips = partition.flips(threshold)
                num_chunks = math.ceil(len(queries) * len(flips) / _PROBES_PER_BATCH)
                for chunk in np.array_split(queries, num_chunks):
                    keys = ((chunk & partition.mask)[:, None] ^ flips).ravel()
                    columns = [
                        np.repeat(chunk, len(flips)),
                        np.full(len(keys), part, "i4"),
                        keys,
                    ]
                    yield pa.record_batch(columns, ["fingerprint", *_BUCKET_COLUMNS])


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each slice's edges to one per fingerprint, pointing to its component's minimum."""
    for batch in batches:
        for rows in split_into_slices(batch["neighbours"], _PROBES_PER_BATCH):
            neighbours = batch["neighbours"][rows]
            sources = np.repeat(
                batch["fingerprint"][rows].to_numpy(), get_row_lengths(neighbours)
            )
            nodes, edges = np.unique(
                [sources, neighbours.flatten().to_numpy()], return_inverse=True
            )
            edges = edges.reshape(2, -1)
            roots = np.arange(len(nodes))
            while (edges[0] != edges[1]).any():
                np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                edges = roots[edges]
            yield pa.record_batch({"fingerprint": nodes, "other": nodes[roots]})


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting ``size`` counts element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy()).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    cell_counts = (
        fingerprints.mapInArrow(sum_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
    )
    totals = np.zeros(size)
    for cell, total in cell_counts.collect():
        totals[cell] = total
    return totals


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = (fingerprints[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64)


def _extract_block_values(fingerprints: np.ndarray, block: list[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(block)
    )


def _sum_frequencies_by_distance(freqs: np.ndarray, distance: int) -> np.ndarray:
    """For each value, sum the frequencies of values at Hamming distance 0, 1, ... ``distance``."""
    table = np.zeros((len(freqs), distance + 1))
    table[:, 0] = freqs
    for bit in range(_BLOCK_BITS):
        table[:, 1:] += table[np.arange(len(freqs)) ^ (1 << bit), :-1]
    return table
