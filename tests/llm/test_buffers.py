"""Tests for the array helpers, compared with pure Python, and for the packed-record shuffle."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm import buffers, packets

TEXTS_STRATEGY = st.lists(st.none() | st.text("aB1 é\n\0"), max_size=6)


@settings(deadline=None)
@given(texts=TEXTS_STRATEGY, skipped=st.integers(0, 3))
def test_split_words_handles_sliced_arrays(texts, skipped):
    table = buffers.build_translation_table(b"ab1")
    words, offsets = buffers.split_words(pa.array(texts, pa.string())[skipped:], table)
    expected = [
        re.findall(b"[ab1]+", (text or "").encode().lower()) for text in texts[skipped:]
    ]
    assert buffers.to_list_array(words, offsets).to_pylist() == expected


@settings(deadline=None)
@given(texts=TEXTS_STRATEGY, size=st.integers(1, 9))
def test_slices_cover_every_row_once(texts, size):
    slices = buffers.split_into_slices(pa.array(texts, pa.string()), size)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


@pytest.mark.parametrize("collides", [False, True])
def test_groups_equal_rows_despite_hash_collisions(monkeypatch, collides):
    if collides:
        monkeypatch.setattr(buffers, "mix", lambda first, _: first % 2)
    columns = np.random.default_rng(0).integers(0, 4, (2, 200))
    order, group_starts = buffers.group_equal_rows(list(columns))
    groups = [
        set(map(tuple, columns.T[indices]))
        for indices in np.split(order, group_starts[1:])
    ]
    assert list(map(len, groups)) == [1] * 16


def test_three_stage_shuffle_buckets_records_by_key(spark, monkeypatch):
    monkeypatch.setattr(packets, "FAN_OUT", 3)
    df = spark.range(5000, numPartitions=3)
    grouped = packets.shuffle_records(
        df, lambda batch: [{"key": batch[0].to_numpy() % 700}], ["key"], 20
    )
    counts = Counter()
    for bucket, payloads in grouped.agg({"payload": "collect_list"}).collect():
        keys = packets.deserialize_records(*payloads)["key"]
        assert set(packets.assign_buckets(buffers.mix(keys), 20)) == {bucket}
        counts.update(keys.tolist())
    assert counts == Counter(i % 700 for i in range(5000))
