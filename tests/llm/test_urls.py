"""Test URL filters: listed rules against handwritten cases, mined rules against brute-force counts.

All URLs are synthetic.
"""

import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
from pyspark.sql.functions import col, sort_array

from candlewick.llm import queries
from candlewick.llm.urls import (
    MiningThresholds,
    filter_urls,
    mine_rules,
    create_rules_df,
    url_tokens,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import collect_by_id, write_folder

LABELLED_URL_SCHEMA = "url string, bad boolean"
CASES = {
    "http://My.Example.COM/en/a?x=/y#z": (
        "my.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com?q=/en/": ("example.com", "", None, "allow"),
    "x://net/es/1": ("net", "/es/1", "net/es/", "block"),
    "http://a.net/fr": ("a.net", "/fr", None, "allow"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "http://É.net/fr/http://b.com/\nc": (
        "É.net",
        "/fr/http://b.com/\nc",
        "net/fr/",
        "block",
    ),
    f"http://{'a.' * 5000}net/es/": (f"{'a.' * 5000}net", "/es/", "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def generate_labelled_urls(seed, count):
    """Yield URLs labelled bad if they contain "casino" or both "free" and "pills", with 2% label noise."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["news", "casino", "free", "shop", "wiki", "blog"])
        path = rng.sample(["pills", "sport", "games", "art", "maps", "food"], 2)
        is_bad = host == "casino" or (host == "free" and "pills" in path)
        is_mislabelled = rng.random() < 0.02
        yield f"http://{host}.test/{'/'.join(path)}?id={seed}x{i}", is_bad != is_mislabelled


def test_longest_matching_listed_rule_takes_precedence(spark, tmp_path):
    pages = pa.table({"page_id": range(len(CASES)), "url": list(CASES)})
    labels = pa.table(
        {"doc_id": [0, 1, 2], "quality": [0, None, 1], "toxic": [None, None, 0]}
    )
    result_df = queries.url_filters(
        spark, write_folder(tmp_path, pages=pages, labels=labels)
    )
    assert collect_by_id(result_df, "host", "path", "rule", "verdict") == dict(
        enumerate(CASES.values())
    )


def test_mines_all_minimal_rules_even_from_long_urls(spark):
    shared_path = "/".join(f"part{n}" for n in range(24))
    long_urls = [
        (f"http://{host}.test/{shared_path}/{suffix}?{n}", (host, suffix) == ("a", "z"))
        for n, host, suffix in product(range(6), "ab", "yz")
    ]
    labelled_df = spark.createDataFrame(
        [*generate_labelled_urls(1, 600), *long_urls], LABELLED_URL_SCHEMA
    )
    total_counts, bad_counts = Counter(), Counter()
    for tokens, is_bad in labelled_df.select(
        sort_array(url_tokens(col("url"))), "bad"
    ).collect():
        patterns = [
            pattern for size in (1, 2, 3) for pattern in combinations(tokens, size)
        ]
        total_counts.update(patterns)
        bad_counts.update(patterns * is_bad)
    qualifying_patterns = {
        p
        for p, support in bad_counts.items()
        if support >= 5 and support / total_counts[p] >= 0.8
    }
    minimal_patterns = {
        p
        for p in qualifying_patterns
        if not any(set(other) < set(p) for other in qualifying_patterns)
    }

    mined_rules = mine_rules(labelled_df, MiningThresholds(min_count=5)).collect()
    assert {
        tuple(rule.pattern): (rule.support, rule.confidence) for rule in mined_rules
    } == {
        pattern: (bad_counts[pattern], bad_counts[pattern] / total_counts[pattern])
        for pattern in minimal_patterns
    }
    assert {
        ("host:casino",),
        ("host:free", "path:pills"),
        ("host:a", "path:z"),
    } <= minimal_patterns


def test_rules_grow_until_confidence_threshold_is_met(spark):
    rows, expected = [], {}
    for size in (4, 6):
        words = [f"set{size}word{n}" for n in range(size)]
        expected[tuple(f"path:{word}" for word in words)] = (10, 1.0)
        for path, n in product([words, *combinations(words, size - 1)], range(10)):
            rows.append((f"http://a.test/{'/'.join(path)}?{n}", len(path) == size))
    mined_rules = mine_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA)).collect()
    assert {
        tuple(rule.pattern): (rule.support, rule.confidence) for rule in mined_rules
    } == expected


def test_classifies_held_out_urls_and_listed_rules_override_mined_rules(spark):
    mined_rules_df = mine_rules(
        spark.createDataFrame(
            list(generate_labelled_urls(1, 1500)), LABELLED_URL_SCHEMA
        )
    )
    held_out = [*generate_labelled_urls(2, 500), ("http://casino.test/help/", False)]
    listed_rules_df = create_rules_df(spark, [("allow", "casino.test", "/help/")])
    results = filter_urls(
        spark.createDataFrame(held_out, LABELLED_URL_SCHEMA),
        listed_rules_df,
        mined_rules_df,
    ).collect()
    assert sum((row.verdict == "block") == row.bad for row in results) > 0.96 * len(
        held_out
    )
    overridden = [(row.verdict, row.pattern) for row in results if row.rule]
    assert overridden == [("allow", ["host:casino"])]


def test_handles_duplicates_column_name_collisions_and_empty_tables(spark):
    mined_rules_df = mine_rules(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    listed_rules_df = create_rules_df(
        spark, [("allow", "test", "/"), ("block", "test", "/")]
    )
    rows = [("http://a.test/", 1, 2, 3)] * 2
    pages_df = spark.createDataFrame(rows, ["url", "verdict", "entry", "document"])
    result_df = filter_urls(pages_df, listed_rules_df, mined_rules_df)
    assert (
        collect_sorted_rows(result_df, "verdict", "entry", "document")
        == [("block", 2, 3)] * 2
    )
    assert (
        filter_urls(
            pages_df.limit(0), create_rules_df(spark, []), mined_rules_df
        ).collect()
        == []
    )
