"""Rank suffixes by distributed prefix doubling, up to a fixed window size.

A suffix's initial rank is its first 16 bytes. Each round pairs the rank at a position with the rank
at a growing offset; Spark sorts these pairs, and equal pairs get the same new rank, their minimum
position. A suffix with a unique rank is excluded from later rounds (Manber and Myers, 1993;
Dementiev et al., 2008). After the round that reaches the window size, suffixes with the same rank
start with the same window.

Text pieces are packed into *blocks* that store ranks as arrays, so looking up the rank at an offset
needs no join. Each block deduplicates its pieces and picks one *representative* position per
distinct rank pair, so frequent text cannot skew a task. Duplicates and near-duplicates mostly land
in the same block. A representative is shuffled for sorting only if its anchors indicate that
another block may contain its window.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, shiftright
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from candlewick.llm.anchors import (
    NO_ID,
    WORD_BYTES,
    pack_leading_bytes,
    decode_marked_spans,
    find_shared_windows,
)
from candlewick.llm.buffers import (
    to_list_array,
    lengths_to_offsets,
    group_equal_rows,
    offsets_to_row_indices,
    get_byte_buffers,
    run_starts,
    split_into_slices,
    spread,
    window_starts,
)
from candlewick.llm.packets import serialize_records, deserialize_records
from candlewick.scratch import materialize

_FIRST_WIDTH = 2 * WORD_BYTES
# A position packs the partition ID, the block index in the partition, and the offset in the block.
_BLOCK_BITS = 16
_OFFSET_BITS = 23
_BLOCK_SCHEMA = "block long, pieces array<struct<start long, text binary, least long>>"

# The prefix lengths that the ranks cover before and after a round.
Step = tuple[int, int]


def find_duplicate_windows(
    pieces: DataFrame, window_size: int, scratch_dir: str
) -> DataFrame:
    """Return ``identity``, ``start`` and ``end`` of window runs also found under a lower owner ID."""
    widths = [min(_FIRST_WIDTH, window_size)]
    while len(widths) == 1 or widths[-1] < window_size:
        widths.append(min(2 * widths[-1], window_size))
    steps = list(pairwise(widths))

    identity_ddl = pieces.select("identity").schema.toDDL()
    uses_ddl = f"uses array<struct<{identity_ddl}, owner long, start int, piece int>>"
    sorted_pieces = pieces.repartitionByRange(
        "tag", "owner", "start"
    ).sortWithinPartitions("tag")
    packed_df = sorted_pieces.mapInArrow(
        partial(_build_blocks, steps[0]), f"{_BLOCK_SCHEMA}, {uses_ddl}, ranks binary"
    )
    blocks = materialize(packed_df, scratch_dir)
    texts = blocks.select(col("block").alias("owner"), inline("pieces"))
    shared_windows = materialize(
        find_shared_windows(texts.drop("least"), window_size), scratch_dir
    )

    def cogroup_with_ranks(
        states: DataFrame, step: Step, *extra_dfs: DataFrame
    ) -> PandasCogroupedOps:
        ranked = materialize(
            _rank_duplicate_pairs(states, step, window_size), scratch_dir
        )
        ranked = ranked.withColumn("block", shiftright("position", _OFFSET_BITS))
        for extra_df in extra_dfs:
            states = states.join(extra_df, "block")
        return states.groupBy("block").cogroup(ranked.groupBy("block"))

    states = blocks.drop("uses").join(
        shared_windows.toDF("block", "marks"), "block", "left"
    )
    for step, next_step in pairwise(steps):
        reranked = cogroup_with_ranks(states, step).applyInArrow(
            _make_rerank_function(next_step), states.schema
        )
        states = materialize(reranked, scratch_dir)
    final_groups = cogroup_with_ranks(states, steps[-1], blocks.select("block", "uses"))
    span_schema = f"{identity_ddl}, start int, end int"
    return final_groups.applyInArrow(
        lambda state, ranked: _extract_duplicate_runs(state, ranked, window_size),
        span_schema,
    )


class _Block:
    """Array view of one block's state.

    ``speakers`` maps each position to its representative, or to -1 if excluded from later rounds.
    """

    def __init__(self, state: pa.RecordBatch | pa.Table) -> None:
        self._state = state
        self._pieces = state["pieces"][0].values
        self.data, self.bounds = get_byte_buffers(self._pieces.field("text"))
        self.offsets = np.arange(len(self.data))
        self.origin = state["block"][0].as_py() << _OFFSET_BITS
        deltas = (
            deserialize_records(serialized)
            if (serialized := state["ranks"][0].as_py())
            else {}
        )
        self.speakers = self.offsets + deltas.get("speakers", 0)
        self.ranks = self.offsets + deltas["ranks"] if "ranks" in deltas else None

    def pairs(self, positions: np.ndarray, step: Step) -> list[np.ndarray]:
        """Return the two ranks that together cover the step's new width from each position."""
        ranks = self.ranks
        if ranks is None:
            ranks = pack_leading_bytes(self.data, min(step[0], WORD_BYTES)).view(
                np.int64
            )
        return [ranks[positions + offset] for offset in _get_pair_offsets(step)]

    def elect(self, is_shared: np.ndarray, step: Step) -> pa.RecordBatch | pa.Table:
        """Return the block state with one representative per distinct pair of non-unique ranks.

        Within repeated text, ranks and representatives increase with the position, so they are
        stored as deltas from it.
        """
        positions = window_starts(self.bounds, step[1])
        positions = positions[
            is_shared[positions] & is_shared[positions + step[1] - step[0]]
        ]
        order, group_starts = group_equal_rows(self.pairs(positions, step))
        positions = positions[order]
        representatives = np.full(len(self.data), -1)
        representatives[positions] = np.repeat(
            np.minimum.reduceat(positions, group_starts),
            np.diff(group_starts, append=len(positions)),
        )
        deltas = {"speakers": (representatives - self.offsets).astype(np.int32)}
        if self.ranks is not None:
            deltas["ranks"] = self.ranks - self.offsets
        column_index = self._state.column_names.index("ranks")
        return self._state.set_column(
            column_index, "ranks", pa.array([serialize_records(deltas)])
        )

    def outward_speakers(self, max_offset: int) -> np.ndarray:
        """Return the representatives of positions up to ``max_offset`` past a marked window's start."""
        spans, _ = decode_marked_spans(pa.array([self._state["marks"][0]]))
        endpoints = spans["start"], spans["start"] + spans["windows"] + max_offset
        start_counts, end_counts = (
            np.bincount(endpoint, minlength=len(self.data) + 1)
            for endpoint in endpoints
        )
        representatives = self.speakers[np.cumsum(start_counts - end_counts)[:-1] > 0]
        return np.flatnonzero(np.bincount(representatives[representatives >= 0]))

    def least_owners(self) -> np.ndarray:
        """Return the minimum owner ID of each representative's group, and of the piece elsewhere."""
        min_owners = np.repeat(
            self._pieces.field("least").to_numpy(), np.diff(self.bounds)
        )
        positions = np.flatnonzero(self.speakers >= 0)
        np.minimum.at(min_owners, self.speakers[positions], min_owners[positions])
        return min_owners


def _get_pair_offsets(step: Step) -> list[int]:
    """Return the offsets of a pair's values. An initial rank is raw bytes and may span two words."""
    width, new_width = step
    word_offsets = {0, max(width - WORD_BYTES, 0)} if width <= _FIRST_WIDTH else {0}
    return sorted(
        {
            start + word_offset
            for start in (0, new_width - width)
            for word_offset in word_offsets
        }
    )


def _build_blocks(
    step: Step, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << _BLOCK_BITS)
    for batch in batches:
        for row_slice in split_into_slices(batch["bytes"]):
            texts = batch["bytes"][row_slice].dictionary_encode()
            occurrences = batch[row_slice]
            min_owners = np.full(len(texts.dictionary), NO_ID)
            np.minimum.at(
                min_owners, texts.indices.to_numpy(), occurrences["owner"].to_numpy()
            )
            starts = get_byte_buffers(texts.dictionary)[1][:-1]
            pieces = pa.record_batch(
                {"start": starts, "text": texts.dictionary, "least": min_owners}
            )
            occurrences = occurrences.drop_columns(["tag", "bytes"]).append_column(
                "piece", texts.indices
            )
            columns = [
                [next(block_ids)],
                _to_single_list_array(pieces),
                _to_single_list_array(occurrences),
                [None],
            ]
            block = _Block(
                pa.record_batch(columns, ["block", "pieces", "uses", "ranks"])
            )
            yield block.elect(np.ones(len(block.data), bool), step)


def _to_single_list_array(batch: pa.RecordBatch) -> pa.Array:
    return to_list_array(batch.to_struct_array(), np.array([0, len(batch)]))


def _rank_duplicate_pairs(states: DataFrame, step: Step, window_size: int) -> DataFrame:
    """Return the ``position`` and new ``rank`` of each representative whose pair is duplicated.

    The last round no longer needs a position as the rank, so it uses the minimum owner ID instead.
    """
    is_last_round = step[1] == window_size
    pair_columns = [f"at{offset}" for offset in _get_pair_offsets(step)]
    columns = (
        [*pair_columns, "position", "owner"]
        if is_last_round
        else [*pair_columns, "position"]
    )

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = _Block(batch[row : row + 1])
                positions = block.outward_speakers(window_size - step[1])
                min_owners = [block.least_owners()[positions]] if is_last_round else []
                yield pa.record_batch(
                    [
                        *block.pairs(positions, step),
                        block.origin + positions,
                        *min_owners,
                    ],
                    columns,
                )

    pairs = states.mapInArrow(emit_pairs, ", ".join(f"{name} long" for name in columns))
    pair_window = Window.partitionBy(*pair_columns)
    rank = F.min(columns[-1]).over(pair_window)
    pair_count = F.count("*").over(pair_window)
    ranked = pairs.select("position", rank.alias("rank"), pair_count.alias("senders"))
    return ranked.where(col("senders") > 1).drop("senders")


def _make_rerank_function(next_step: Step) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def rerank(state: pa.Table, ranked: pa.Table) -> pa.Table:
        block = _Block(state)
        representatives = block.speakers
        matched_positions = ranked["position"].to_numpy() - block.origin
        ranks = block.origin + block.offsets
        ranks[matched_positions] = ranked["rank"].to_numpy()
        group_sizes = np.bincount(
            representatives[representatives >= 0], minlength=len(representatives)
        )
        group_sizes[matched_positions] += 1
        is_shared = (representatives >= 0) & (group_sizes[representatives] > 1)
        block.ranks = np.where(is_shared, ranks[representatives], ranks)
        return block.elect(is_shared, next_step)

    return rerank


def _extract_duplicate_runs(
    state: pa.Table, ranked: pa.Table, window_size: int
) -> pa.Table:
    block = _Block(state)
    occurrences = state["uses"][0].values
    min_owners = block.least_owners()
    min_owners[ranked["position"].to_numpy() - block.origin] = ranked["rank"].to_numpy()
    min_owners = np.where(block.speakers >= 0, min_owners[block.speakers], min_owners)

    piece, owner, start = (
        occurrences.field(name).to_numpy() for name in ("piece", "owner", "start")
    )
    window_counts = np.diff(block.bounds)[piece] - window_size + 1
    offsets = lengths_to_offsets(window_counts)
    row_indices = offsets_to_row_indices(offsets)
    is_duplicate = (
        min_owners[spread(block.bounds[piece], window_counts)] < owner[row_indices]
    )
    run_offsets = np.flatnonzero(run_starts(row_indices, is_duplicate))
    run_lengths = np.diff(run_offsets, append=len(row_indices))[
        is_duplicate[run_offsets]
    ]
    run_offsets = run_offsets[is_duplicate[run_offsets]]
    span_starts = (
        start[row_indices[run_offsets]]
        + run_offsets
        - offsets[row_indices[run_offsets]]
    )
    return pa.table(
        {
            "identity": occurrences.field("identity").take(row_indices[run_offsets]),
            "start": span_starts.astype(np.int32),
            "end": (span_starts + run_lengths + window_size - 1).astype(np.int32),
        }
    )
