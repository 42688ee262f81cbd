"""Test SimHash grouping and Hamming distance search against a brute-force pairwise comparison."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from candlewick.llm import queries
from candlewick.llm.hamming import (
    allocate_thresholds,
    group_bits,
    find_hamming_edges,
    plan_partitions,
)
from candlewick.llm.simhash import drop_near_duplicates
from candlewick.llm.union_find import union_find
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    make_document_table,
    documents,
    replace_random_words,
    reference_connected_components,
    lower_ascii,
    make_edge_case_corpus,
    generate_text,
    split_words,
    write_folder,
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints(seed):
    """Generate loose clusters of fingerprints, plus a large group that shares its high bits."""
    rng, values = random.Random(seed), set()
    for centre in (rng.getrandbits(64) for _ in range(60)):
        for _ in range(12):
            flipped_bits = rng.sample(range(64), rng.randrange(5))
            values.add(centre ^ sum(1 << bit for bit in flipped_bits))
    values.update(
        rng.getrandbits(32) & rng.getrandbits(32) & 0xFFFFFF for _ in range(400)
    )
    return np.array(sorted(values), np.uint64).view(np.int64)


def make_fingerprint_df(spark, values):
    return spark.createDataFrame(pa.table({"fingerprint": values})).coalesce(2)


def test_query_matches_brute_force(spark, tmp_path):
    near_duplicates = [
        replace_random_words(generate_text(n % 5, 500), n, changes=n % 7)
        for n in range(80)
    ]
    rows = make_edge_case_corpus(*near_duplicates, near_duplicates[0].upper())
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    roots = reference_connected_components(edges)

    result_df = queries.simhash_groups(
        spark, write_folder(tmp_path, documents=make_document_table(rows))
    )
    assert collect_by_id(result_df, "fingerprint", "component_id") == {
        doc_id: (f"{value:016x}", roots.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    }


@pytest.mark.parametrize(
    ("distance", "parts"), [(3, 2), (3, 3), (3, 6), (1, 3), (5, 4)]
)
def test_every_partition_layout_finds_all_components(spark, distance, parts):
    values = generate_clustered_fingerprints(distance)
    edges_df = find_hamming_edges(
        make_fingerprint_df(spark, values), distance, parts=parts, tile_size=16
    )
    expected_edges = [
        pair
        for pair in combinations(values.tolist(), 2)
        if hamming_distance(*pair) <= distance
    ]
    assert reference_connected_components(
        collect_sorted_rows(edges_df)
    ) == reference_connected_components(expected_edges)


def test_threshold_allocation_skips_skewed_partition(spark):
    values = np.random.default_rng(0).integers(0, 2**48, 3000)
    values[1000:] |= np.int64(-1) << 48
    partitions = plan_partitions(make_fingerprint_df(spark, values), len(values), 4, 3)
    assert sorted(partitions[0].bits) == list(range(48, 64))
    thresholds = allocate_thresholds(
        [partition.costs(values, len(values)) for partition in partitions]
    )
    assert {tuple(sorted(allocation)) for allocation in thresholds.T.tolist()} == {
        (-1, 0, 0, 1)
    }
    assert set(thresholds[0]) == {-1}


def test_threshold_allocation_minimises_cost():
    costs = list(np.random.default_rng(0).random((3, 50, 5)))
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for row, chosen in enumerate(allocate_thresholds(costs).T + 1):
        totals = {
            allocation: sum(cost[row, n] for cost, n in zip(costs, allocation))
            for allocation in valid_allocations
        }
        assert tuple(chosen) == min(totals, key=totals.get)


def test_every_bit_is_in_exactly_one_group():
    groups = group_bits(np.zeros((64, 64)), 3)
    assert sorted(sum(groups, [])) == list(range(64)) and list(map(len, groups)) == [
        22,
        21,
        21,
    ]


def test_union_find_handles_chains_stars_nulls_and_self_loops(spark):
    shuffled = random.Random(0).sample(range(1000, 1060), 60)
    edges = [(n + 1, n) for n in range(40)] + list(zip(shuffled, shuffled[1:]))
    edges += [(500, n) for n in range(400, 600)]
    edges_df = spark.createDataFrame(
        [*edges, (7, None), (9000, 9000)], "a long, b long"
    )
    assert collect_by_id(
        union_find(edges_df), "root"
    ) == reference_connected_components(edges)


def test_keeps_one_row_per_duplicate_group(spark):
    text_a = generate_text(1, 400)
    text_b = generate_text(2, 400)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (9, None),
        (8, " "),
    ]
    docs = documents(spark, rows, clashing=True)
    expected_df = documents(
        spark, [(5, text_a), (None, text_b), (8, " ")], clashing=True
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        expected_df
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
