"""Test quality rule counts against a pure Python reference, and test host-level filtering."""

import random
from collections import Counter

import pytest

from candlewick.llm import queries
from candlewick.llm.quality import (
    estimate_beta_prior,
    evaluate_quality,
    filter_by_quality,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    make_document_table,
    documents,
    make_edge_case_corpus,
    generate_text,
    read_sample_documents,
    split_words,
    write_folder,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_python_reference(spark, sample_folder, tmp_path):
    rows = make_edge_case_corpus(
        *(text for _, text in read_sample_documents(sample_folder))
    )
    result_df = queries.quality_rules(
        spark, write_folder(tmp_path, documents=make_document_table(rows))
    )
    assert collect_by_id(result_df, *COUNT_COLUMNS) == {
        doc_id: reference_counts(text) for doc_id, text in rows
    }
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_filter_decisions_agree_with_quality_labels(spark, sample_folder):
    evaluated_df = queries.quality_rules(spark, sample_folder).filter("NOT base_failed")
    labelled_df = evaluated_df.join(
        queries.read_table(spark, sample_folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_failed_rules_are_reported_by_name(spark):
    clean_text = generate_text(1, 60)
    texts = {
        "too_short": generate_text(2, 49),
        "repetitive": " ".join([generate_text(3, 20)] * 3),
        "symbols": clean_text.replace(" ", "## "),
        "repeated_lines": clean_text + "\nmenu\nhome\nhome\nmenu\nmenu\nmenu",
        "shouting": clean_text.upper(),
        None: generate_text(4, 50),
    }
    evaluated_df = evaluate_quality(documents(spark, enumerate(texts.values())))
    expected = [([name] if name else [], not name) for name in texts]
    assert collect_by_id(evaluated_df, "failed_rules", "kept") == dict(
        enumerate(expected)
    )


def test_rejects_clean_documents_from_bad_host_unless_host_is_small(spark):
    rng = random.Random(0)
    outcomes = [(f"host{n}", rng.random() < 0.1) for n in range(30) for _ in range(10)]
    outcomes += [("spam", n > 2) for n in range(80)]
    outcomes += [("small", True), ("small", True), ("small", False)]
    outcomes += [(None, n > 0) for n in range(40)]
    rows = [
        (n, generate_text(n, 5 if is_bad else 60), host)
        for n, (host, is_bad) in enumerate(outcomes)
    ]

    clean_df = evaluate_quality(documents(spark, rows)).filter("size(failed_rules) = 0")
    row_by_host = {row.source: row for row in clean_df.collect()}
    assert {host for host, row in row_by_host.items() if not row.kept} == {"spam"}
    assert 0.85 < row_by_host["spam"].host_rate < 77 / 80
    assert 0.1 < row_by_host["small"].host_rate < 0.5
    assert row_by_host[None].host_rate is None


def test_recovers_beta_prior_from_noisy_rates(spark):
    rng = random.Random(1)
    sizes = [rng.randint(2, 60) for _ in range(4000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(3, 9))) for size in sizes
    ]
    mean, weight = estimate_beta_prior(
        spark.createDataFrame(host_counts, ["documents", "failures"])
    )
    assert (mean, weight) == (pytest.approx(0.25, abs=0.01), pytest.approx(12, rel=0.2))


def test_filter_returns_passing_rows_unchanged(spark):
    good_text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    rows = [
        (1, good_text),
        (1, good_text),
        (1, "short"),
        (None, other_text),
        (None, "junk"),
        (2, None),
        (3, ""),
    ]
    docs = documents(spark, [(*row, "the only host") for row in rows], clashing=True)
    assert collect_sorted_rows(filter_by_quality(docs)) == collect_sorted_rows(
        docs.filter("length(text) > 9")
    )


def test_empty_input(spark):
    assert filter_by_quality(documents(spark, [])).collect() == []
