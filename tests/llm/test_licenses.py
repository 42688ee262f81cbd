"""Test license scanning against brute-force scoring of every passage and template, using synthetic documents."""

import random
import textwrap
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest

from candlewick.llm import queries
from candlewick.llm.license_templates import FULL_TEXTS, TEMPLATES, LicenseTemplate
from candlewick.llm.licenses import LicenseMatcher, normalised_words, scan_licenses
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    make_edge_case_corpus,
    generate_text,
    read_sample_documents,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def matches_in(*texts, templates=TEMPLATES, threshold=0.85):
    return LicenseMatcher(templates, threshold).scan(pa.array(texts)).to_pylist()


def test_every_template_matches_its_own_license():
    results = matches_in(*(template.text for template in TEMPLATES))
    assert [
        [(match["license"], match["score"]) for match in matches] for matches in results
    ] == [[(template.license, 1.0)] for template in TEMPLATES]


@pytest.mark.parametrize(
    "name", ["MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "LGPL-2.1"]
)
def test_detects_rewrapped_and_edited_header_in_long_file(name):
    edited_text = (
        replace_random_words(FULL_TEXTS[name], 3)
        .replace("License", "Licence")
        .replace('"', "”")
    )
    header = textwrap.indent(textwrap.fill(edited_text, 60), " * ")
    text = f"/* Copyright 2020 Zoë Nobody\n{header}\n */\n{generate_text(1, 3000)}"
    ((match,),) = matches_in(text)
    assert match["license"] == name and 0.9 < match["score"] < 1
    assert normalised_words(text[match["start"] : match["end"]]) == normalised_words(
        edited_text
    )


@pytest.mark.parametrize(
    ("before", "notice", "after", "name"),
    [
        ("This project is ", "licensed under the MIT License.", "", "MIT"),
        (
            "Copyright 2020 Foo, ",
            "all rights reserved",
            "",
            "LicenseRef-All-Rights-Reserved",
        ),
        (
            "Zoë's 😀 tool was ",
            "released under the GPLv3",
            " some years ago.",
            "GPL-3.0",
        ),
    ],
)
def test_detects_notice_inside_longer_sentence(before, notice, after, name):
    ((match,),) = matches_in(before + notice + after)
    assert (match["license"], match["score"]) == (name, 1.0)
    assert (match["start"], match["end"]) == (len(before), len(before + notice))


def test_common_license_prefix_does_not_match():
    assert matches_in("This work is licensed under the terms that we agreed on.") == [
        []
    ]


def test_pruning_bounds_cause_no_false_negatives():
    rng, match_count = random.Random(0), 0
    for seed in range(300):
        template = LicenseTemplate(
            "X", "restricted", generate_text(seed, rng.randint(3, 9), vocabulary=4)
        )
        lines = [
            generate_text(f"{seed}-{n}", rng.randint(1, 5), vocabulary=4)
            for n in range(6)
        ]
        template_bigrams, best = set(pairwise(template.text.split())), []
        words = " ".join(lines).split()
        line_boundaries = {0, *accumulate(len(line.split()) for line in lines)}
        for start, end in combinations(range(len(words) + 1), 2):
            bigrams = set(pairwise(words[start:end]))
            if (
                score := 2
                * len(bigrams & template_bigrams)
                / (len(bigrams) + len(template_bigrams))
            ) >= 0.6:
                best = [
                    max(
                        [
                            *best,
                            (
                                len(bigrams & template_bigrams),
                                {start, end} <= line_boundaries,
                                score,
                            ),
                        ]
                    )
                ]
        (matches,) = matches_in("\n".join(lines), templates=[template], threshold=0.6)
        assert [match["score"] for match in matches[:1]] == [
            score for *_, score in best
        ]
        match_count += bool(best)
    assert 50 < match_count < 290


def test_detects_sample_notices_without_false_positives(spark, sample_folder):
    licenses_by_id = collect_by_id(
        queries.license_scan(spark, sample_folder), "licenses"
    )
    for doc_id, text in read_sample_documents(sample_folder):
        expected = {
            name for notice, name in NOTICES.items() if notice in text.split("\n")
        }
        assert expected <= set(licenses_by_id[doc_id].split(","))
        assert (
            not licenses_by_id[doc_id]
            or "licen" in text.lower()
            or "reserved" in text.lower()
        )
    assert any(licenses_by_id.values())


def test_handles_edge_case_rows_and_empty_input(spark):
    two_notices = "Released under the MIT License. All rights reserved."
    docs = documents(
        spark,
        [*make_edge_case_corpus(), (None, two_notices), (None, two_notices)],
        clashing=True,
    )
    scanned_df = scan_licenses(docs).selectExpr("doc_id", "kept", "licenses.kind")
    expected_row = (None, "kept", ["permissive", "restricted"])
    assert collect_sorted_rows(scanned_df.filter("size(kind) > 0")) == [
        expected_row,
        expected_row,
    ]
    assert scanned_df.filter("size(kind) = 0").count() == len(make_edge_case_corpus())
    assert scan_licenses(documents(spark, [])).collect() == []
