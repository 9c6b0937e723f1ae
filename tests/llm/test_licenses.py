"""Test that licence detection tolerates edits, distinguishes licences and ignores similar prose."""

from __future__ import annotations

import re
import tomllib
from importlib.resources import files
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    listed,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.licenses import LicenseScanner, scan_licenses
from tillhouse.llm.patience import align, longest_increasing_subsequence

SCANNER = LicenseScanner()
TEMPLATES = tomllib.loads(
    (files("tillhouse.llm") / "license_templates.toml").read_text()
)
SAMPLE_LINES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def detect_licenses(text: str) -> list[tuple[str, float]]:
    return [notice[:2] for notice in SCANNER.notices(text.encode())]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_is_optimal(numbers):
    longest = [
        number for _, number in longest_increasing_subsequence(list(enumerate(numbers)))
    ]
    assert (
        longest
        == sorted(longest)
        == [number for number in numbers if number in longest]
    )
    assert all(
        list(candidate) != sorted(candidate)
        for candidate in combinations(numbers, len(longest) + 1)
    )


@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_alignment_matches_repeated_words_between_anchors():
    pairs = align("x the a the b the".split(), "the a y the b the".split())
    assert pairs == [(1, 0), (2, 1), (3, 3), (4, 4), (5, 5)]


@pytest.mark.parametrize("name", TEMPLATES)
def test_detects_every_occurrence_of_each_template(name):
    for template in TEMPLATES[name]:
        notice = re.sub(r"[\[\]]", "", template)
        text = f"the use of a {prose(1, 50)}\n# {notice}\n{notice.upper()}\n{prose(2, 50)} of the"
        assert detect_licenses(text) == [(name, 1.0)] * 2


def test_coverage_decreases_with_edits():
    words = TEMPLATES["ISC"][-1].replace("/", " ").split()
    edited_words = ["changed" if i % 8 == 3 else word for i, word in enumerate(words)]
    assert detect_licenses(
        " ".join(edited_words).replace("hereby", "hereby and for ever")
    ) == [("ISC", 1 - edited_words.count("changed") / len(words))]
    assert (
        detect_licenses(" ".join(words[: len(words) // 2]))
        == detect_licenses(" ".join(reversed(words)))
        == []
    )


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Example License.",
        "Licensed under the GNU General Public License, version 7.",
        "All the tables were reserved, and that is within their rights.",
        "The licence of the MIT press was released last week under seal.",
    ],
)
def test_no_false_positives_on_similar_prose(text):
    assert detect_licenses(text) == []


def test_detects_expected_licenses_in_sample_documents(spark, data_dir):
    texts = load_sample_texts(data_dir)
    rows = queries.license_notices(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.license for row in rows)
    for row in rows:
        text = " ".join(texts[row.doc_id].split())
        expected = {name for line, name in SAMPLE_LINES.items() if line in text}
        assert {
            notice.license for notice in row.notices if notice.coverage == 1
        } == expected
        assert not row.notices or re.search("licens|reserved", text, re.IGNORECASE)


def test_handles_edge_case_rows(spark):
    multi_license = (
        "Released under an MIT licence. All rights reserved. Licensed under CC BY 4.0"
    )
    rows = [
        (None, multi_license),
        (1, None),
        (2, ""),
        (3, multi_license),
        (3, multi_license),
    ]
    rows.append((4, prose(1, 400_000) + " “Licensed under the ISC License”"))
    result_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, rows), "license notices coverage note"
        )
    )
    reserved = ("All-Rights-Reserved", 1.0, "extra")
    no_license = (None, 0.0, "extra")
    assert listed(result_df, "doc_id", "license", "coverage", "note") == [
        *[
            (None, *reserved),
            (1, *no_license),
            (2, *no_license),
            (3, *reserved),
            (3, *reserved),
        ],
        (4, "ISC", 1.0, "extra"),
    ]
    assert detect_licenses(multi_license) == [
        ("MIT", 0.8),
        ("All-Rights-Reserved", 1.0),
        ("CC-BY-4.0", 1.0),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
