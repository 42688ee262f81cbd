"""Test line deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
from pyspark.sql.functions import collect_list, expr, lit

from candlewick.llm.lines import dedup_lines, drop_duplicate_lines
from candlewick.llm.shingles import LineSimilarity
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    reference_connected_components,
    make_edge_case_corpus,
    generate_text,
    split_words,
)

LINE_SIMILARITY = LineSimilarity()


def shingles(line):
    encoded = line.encode("utf-16-le")
    return {
        encoded[offset : offset + 16]
        for offset in range(0, max(len(encoded) - 15, 1), 2)
    }


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def make_line_df(spark, lines):
    return spark.createDataFrame(
        pa.table({"line": range(len(lines)), "content": lines})
    )


def collect_line_buckets(spark, lines):
    grouped = LINE_SIMILARITY.buckets(make_line_df(spark, lines)).groupBy("line")
    buckets_by_line = collect_by_id(
        grouped.agg(collect_list("bucket").alias("buckets")), "buckets"
    )
    return [set(buckets_by_line[i]) for i in range(len(lines))]


def reference_dedup(rows, buckets):
    """Deduplicate lines by comparing every pair that shares an LSH bucket."""
    lines = [
        (key, line)
        for key, text in rows
        if text is not None
        for line in text.split("\n")
    ]
    shingle_sets = {
        i: shingles(line) for i, (_, line) in enumerate(lines) if split_words(line)
    }
    candidates = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if buckets[lines[a][1]] & buckets[lines[b][1]]
    )
    duplicates = reference_connected_components(
        (a, b)
        for a, b in candidates
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    for doc_id, text in rows:
        doc_lines = [
            (i, line)
            for i, (line_doc_id, line) in enumerate(lines)
            if line_doc_id == doc_id
        ]
        retained_lines = [line for i, line in doc_lines if i not in duplicates]
        yield doc_id, text and "\n".join(retained_lines), len(doc_lines), len(
            doc_lines
        ) - len(retained_lines)


def test_components_match_pairwise_comparison_within_buckets(spark):
    rng = random.Random(0)
    cluster = [
        replace_random_words(generate_text("crowd", 50), n, changes=n % 6)
        for n in range(300)
    ]
    chain = [generate_text("chain", n_words) for n_words in range(20, 90, 2)]
    non_ascii = [
        replace_random_words("😀é " + generate_text("wide", 40).replace("a", "語"), n)
        for n in range(5)
    ]
    lines = [
        *cluster,
        *chain,
        *non_ascii,
        *(generate_text(n, n % 30) for n in range(100)),
        *["menu"] * 20,
    ]
    rng.shuffle(lines)
    rows = make_edge_case_corpus(
        *("\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4))
    )

    distinct_lines = list(
        {line for _, text in rows for line in (text or "").split("\n")}
    )
    buckets = dict(zip(distinct_lines, collect_line_buckets(spark, distinct_lines)))
    assert collect_sorted_rows(dedup_lines(documents(spark, rows))) == list(
        reference_dedup(rows, buckets)
    )


def test_banding_finds_pairs_at_threshold_without_false_positives(spark):
    originals = [generate_text(n, 15 + n % 80) for n in range(4000)]
    pairs = [
        (line, replace_random_words(line, n, 1 + len(line) // 150))
        for n, line in enumerate(originals)
    ]
    similar_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.83
    ]
    buckets = collect_line_buckets(spark, sum(similar_pairs, ()))

    def count_collisions(offset):
        return sum(
            bool(buckets[n] & buckets[n + offset]) for n in range(2, len(buckets), 2)
        )

    assert (
        len(similar_pairs) > 500
        and count_collisions(1) >= 0.99 * len(similar_pairs)
        and count_collisions(-1) == 0
    )


def test_banding_finds_truncated_and_repetitive_lines(spark):
    truncated_pairs = [
        (generate_text(n, 200), generate_text(n, 164)) for n in range(500)
    ]
    repetitive_pairs = [
        (f"{generate_text(n, 5)} " * 40, f"{generate_text(n, 5)} " * 500)
        for n in range(100)
    ]
    buckets = collect_line_buckets(spark, sum(truncated_pairs + repetitive_pairs, ()))
    shares_bucket = [
        bool(buckets[n] & buckets[n + 1]) for n in range(0, len(buckets), 2)
    ]
    assert sum(shares_bucket[:500]) >= 0.98 * 500 and all(shares_bucket[500:])


def test_removes_near_duplicates_with_multiple_repeated_runs(spark):
    def make_runs(seed, repeats):
        return "".join(
            f"{generate_text(f'{seed}-{run}', 5)} " * repeats for run in range(2)
        )

    # Synthetic lines with a non-repeating title between the repeated runs.
    pairs = [
        [
            f"{make_runs(n, repeats)}TITLE {n} {make_runs(n, repeats)}"
            for repeats in (40, 50)
        ]
        for n in range(100)
    ]
    assert all(jaccard(*map(shingles, pair)) >= 0.9 for pair in pairs)
    docs = documents(spark, list(enumerate(map("\n".join, pairs))))
    assert collect_by_id(dedup_lines(docs), "n_removed") == dict.fromkeys(range(100), 1)


def test_distinct_shingle_count_is_skipped_for_most_prose_lines(spark, monkeypatch):
    # With the count stubbed to null, any line that needs it gets no samples and drops out of the result.
    monkeypatch.setattr(LineSimilarity, "_set_size", lambda *_: lit(None).cast("int"))
    lines = [
        *(generate_text(n, 60) for n in range(500)),
        *(f"{generate_text(n, 5)} " * 12 for n in range(100)),
    ]
    uncounted_ids = {
        line
        for (line,) in collect_sorted_rows(
            LINE_SIMILARITY.buckets(make_line_df(spark, lines)), "line"
        )
    }
    assert len(uncounted_ids) >= 450 and max(uncounted_ids) < 500


def test_banding_finds_similar_pairs_with_partial_repetition(spark):
    def repeat_prefix(line, fraction):
        return f"{line} {line[: int(fraction * len(line))]}"

    pairs = [
        (
            repeat_prefix(line := generate_text(n, 15 + n % 80), n % 11 / 10),
            replace_random_words(line, n, 1 + len(line) // 150),
        )
        for n in range(4000)
    ]
    similar_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.83
    ]
    buckets = collect_line_buckets(spark, sum(similar_pairs, ()))
    collision_count = sum(
        bool(buckets[n] & buckets[n + 1]) for n in range(0, len(buckets), 2)
    )
    assert len(similar_pairs) > 500 and collision_count >= 0.99 * len(similar_pairs)


def test_bitmap_bound_keeps_all_matches_and_prunes_dissimilar_pairs(spark):
    lines = [
        replace_random_words(generate_text(1, 60), n, changes=n % 12) for n in range(60)
    ]
    sketches_df = LINE_SIMILARITY.sketches(make_line_df(spark, lines))
    other_df = sketches_df.toDF(*(f"other_{name}" for name in sketches_df.columns))
    pairs_df = sketches_df.join(other_df, expr("line < other_line"))
    flagged_df = pairs_df.select(
        "line", "other_line", LINE_SIMILARITY.may_be_alike("other_")
    )
    for a, b, is_candidate in flagged_df.collect():
        similarity = jaccard(shingles(lines[a]), shingles(lines[b]))
        assert similarity > 0.7 if is_candidate else similarity < 0.8


def test_drops_emptied_documents_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (2, "a\n\nb"),
        (2, "a\n\nb"),
        (3, "b\n\na"),
        (None, "a\nc"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_duplicate_lines(documents(spark, rows, clashing=True))
    expected = [(2, "a\n\nb"), (2, "a\n\nb"), (None, "c"), (4, None), (5, "")]
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, expected, clashing=True)
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
