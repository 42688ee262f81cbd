r"""Encode conversations as token IDs with a loss mask, and decode them.

A turn is formatted as ``<turn>`` role ``<text>`` text ``</turn>``. The three special tokens use
reserved IDs just past the vocabulary. Roles and texts are encoded separately and inserted between
them, so no token crosses a special token and content cannot inject one. Special token strings in
the content are escaped, as in ``<\/turn>``, and backslashes are doubled, so the decoded string is
also unambiguous.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    lit,
    make_valid_utf8,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
)

from candlewick.llm.bpe import ByteLevelBpe
from candlewick.llm.buffers import (
    to_list_array,
    lengths_to_offsets,
    get_row_lengths,
    sliced_udf,
    spread,
)
from candlewick.llm.shipping import broadcast

# Listed in token ID order, which is also their order within a turn.
SPECIAL_TOKENS = ("<turn>", "<text>", "</turn>")

_SEQUENCE_SCHEMA = "struct<input_ids: array<int>, loss_mask: array<boolean>>"
_DECODED_SCHEMA = (
    "struct<turns: array<struct<role: string, text: string>>, loss_text: string>"
)
_TURNS_PER_SLICE = 4096


def format_conversations(
    turns_df: DataFrame,
    bpe: ByteLevelBpe,
    *,
    learned_roles: Collection[str] = ("assistant",),
    learn_end: bool = False,
    max_turns: int = 1024,
) -> DataFrame:
    """Encode ``conv_id``, ``turn``, ``role`` and ``text`` rows as ``input_ids`` and ``loss_mask``.

    The mask covers the text of ``learned_roles`` turns and, with ``learn_end``, their end-of-turn
    tokens. Conversations are partitioned into a ``block`` per ``max_turns`` turn numbers so blocks
    can run in separate tasks, and each block is split into a ``part`` per ``max_turns`` rows. The
    output has one row per part: a typical conversation is a single row, and a longer one spans
    multiple rows, to be read in block and part order.

    A null role or text is treated as empty, and rows with a null ID form one conversation. Null
    turn numbers sort first, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Other columns are ignored, and empty input produces no rows.
    """
    content_cols = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    block = floor(col("turn") / max_turns).alias("block")
    turn_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    turn_struct = struct(
        "place",
        escape(col("role")).alias("role"),
        escape(col("text")).alias("text"),
        col("role").isin(*learned_roles).alias("learned"),
    )
    parts_df = (
        turns_df.select("conv_id", "turn", block, *content_cols)
        .withColumn("place", row_number().over(turn_window) - 1)
        .groupBy("conv_id", "block", floor(col("place") / max_turns).alias("part"))
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
    )
    broadcast_bpe = broadcast(turns_df.sparkSession, bpe)
    encode_udf = sliced_udf(
        lambda turn_lists: _build_sequences(turn_lists, broadcast_bpe.value, learn_end),
        _SEQUENCE_SCHEMA,
        _TURNS_PER_SLICE,
    )
    encoded_df = parts_df.withColumn("sequence", encode_udf("turns"))
    return encoded_df.select("conv_id", "block", "part", "sequence.*")


def decode_conversations(formatted_df: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Add decoded columns to the output of :func:`format_conversations`.

    ``turns`` holds each role and text, and ``loss_text`` holds all text covered by the loss mask,
    both unescaped. ``formatted`` is the full sequence as a string, with special tokens and escapes.
    """
    broadcast_bpe = broadcast(formatted_df.sparkSession, bpe)

    @arrow_udf(_DECODED_SCHEMA)
    def decode_udf(id_lists: pa.Array, masks: pa.Array) -> pa.Array:
        return _decode_sequences(id_lists, masks, broadcast_bpe.value)

    def unescape_turn(turn: Column) -> Column:
        return struct(
            unescape(turn.role).alias("role"), unescape(turn.text).alias("text")
        )

    def format_turn(turn: Column) -> Column:
        start_token, separator_token, end_token = map(lit, SPECIAL_TOKENS)
        return concat(start_token, turn.role, separator_token, turn.text, end_token)

    decoded_df = formatted_df.withColumn("read", decode_udf("input_ids", "loss_mask"))
    return decoded_df.select(
        *formatted_df.columns,
        transform("read.turns", unescape_turn).alias("turns"),
        unescape(col("read.loss_text")).alias("loss_text"),
        concat_ws("", transform("read.turns", format_turn)).alias("formatted"),
    )


def escape(text: Column) -> Column:
    """Double each backslash and insert one after the first character of each special token."""
    token_patterns = [f"(?<={token[0]})(?={token[1:]})" for token in SPECIAL_TOKENS]
    return regexp_replace(text, "|".join([r"(?=\\)", *token_patterns]), r"\\")


def unescape(text: Column) -> Column:
    """Remove the escaping added by :func:`escape`."""
    return regexp_replace(text, r"\\(.)", "$1")


def _build_sequences(
    turn_lists: pa.Array, bpe: ByteLevelBpe, learn_end: bool
) -> pa.Array:
    turns = turn_lists.flatten()
    role_ids = bpe.encode(turns.field("role"))
    text_ids = bpe.encode(turns.field("text"))
    role_lengths = get_row_lengths(role_ids)
    text_lengths = get_row_lengths(text_ids)
    turn_offsets = lengths_to_offsets(role_lengths + text_lengths + len(SPECIAL_TOKENS))
    start_pos = turn_offsets[:-1]
    end_pos = turn_offsets[1:] - 1
    separator_pos = start_pos + 1 + role_lengths

    ids = np.empty(turn_offsets[-1], np.int32)
    ids[start_pos], ids[separator_pos], ids[end_pos] = range(
        bpe.size, bpe.size + len(SPECIAL_TOKENS)
    )
    ids[spread(start_pos + 1, role_lengths)] = role_ids.flatten().to_numpy()
    ids[spread(separator_pos + 1, text_lengths)] = text_ids.flatten().to_numpy()

    is_loss_turn = turns.field("learned").to_numpy(zero_copy_only=False)
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[separator_pos[is_loss_turn] + 1] += 1
    mask_deltas[end_pos[is_loss_turn] + learn_end] -= 1
    loss_mask = np.cumsum(mask_deltas[:-1]) > 0

    offsets = turn_offsets[lengths_to_offsets(get_row_lengths(turn_lists))]
    fields = [to_list_array(ids, offsets), to_list_array(loss_mask, offsets)]
    return pa.StructArray.from_arrays(fields, ["input_ids", "loss_mask"])


def _decode_sequences(
    id_lists: pa.Array, masks: pa.Array, bpe: ByteLevelBpe
) -> pa.Array:
    ids = id_lists.flatten().to_numpy()
    offsets = lengths_to_offsets(get_row_lengths(id_lists))
    start_pos, separator_pos, end_pos = (
        np.flatnonzero(ids >= bpe.size).reshape(-1, len(SPECIAL_TOKENS)).T
    )

    def decode_at(indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return bpe.decode(
            to_list_array(ids[indices], lengths_to_offsets(lengths))
        ).cast(pa.string())

    def decode_between(left: np.ndarray, right: np.ndarray) -> pa.Array:
        return decode_at(spread(left + 1, right - left - 1), right - left - 1)

    turn_fields = [
        decode_between(start_pos, separator_pos),
        decode_between(separator_pos, end_pos),
    ]
    turns = pa.StructArray.from_arrays(turn_fields, ["role", "text"])
    loss_indices = np.flatnonzero(
        masks.flatten().to_numpy(zero_copy_only=False) & (ids < bpe.size)
    )
    fields = [
        to_list_array(turns, np.searchsorted(start_pos, offsets)),
        decode_at(loss_indices, np.diff(np.searchsorted(loss_indices, offsets))),
    ]
    return pa.StructArray.from_arrays(fields, ["turns", "loss_text"])
