"""Test license rules on synthetic statements and check that the prefilter drops no matches."""

import re

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from photomill.llm import queries
from photomill.llm.licenses import (
    LicenseRule,
    LicenseScanner,
    scan_licenses,
    load_default_rules,
)
from tests.llm import brute_force as brute
from tests.llm.samples import edge_case_rows, write_documents
from tests.support.tables import collect_by_key

RULES = load_default_rules()
SCANNER = LicenseScanner(RULES)


def unsuppressed_labels(text, scanner=SCANNER):
    return [
        label
        for _, label, *_, suppressed in scanner.scan(text.encode())[1]
        if not suppressed
    ]


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2"]),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("SPDX-License-Identifier: LicenseRef-Ours", ["unknown"]),
        ("Photo: CC BY-NC-SA 4.0; text: CC BY 4.0", ["cc-by-nc-sa", "cc-by"]),
        ("https://creativecommons.org/licenses/by-nc-nd/3.0/", ["cc-by-nc-nd"]),
        (
            "a Creative Commons Attribution-NonCommercial-ShareAlike licence",
            ["cc-by-nc-sa"],
        ),
        ("the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public License v3.0", ["agpl-3"]),
        ("Apache License, Version 2.0, or GPLv3", ["apache-2", "gpl-3"]),
        (
            "Copyright (c) 2021 Example. All rights reserved.",
            ["copyright", "proprietary"],
        ),
        ("Tous droits réservés", ["proprietary"]),
        (
            "Er kam mit Lizenz; she studied at MIT and flew an Apache. Submit license plates.",
            [],
        ),
    ],
)
def test_detects_license_statements(text, labels):
    assert unsuppressed_labels(text) == labels


def test_only_nested_spans_are_suppressed_by_priority_then_length_then_rule_order():
    def scan_with_rules(*specs):
        rules = [
            LicenseRule(label, ("b",), pattern, priority, 0.5)
            for label, pattern, priority in specs
        ]
        return unsuppressed_labels("a b c d", LicenseScanner(rules))

    assert scan_with_rules(("long", "a b c", 1), ("short", "b", 2)) == ["short"]
    assert scan_with_rules(("short", "b", 1), ("long", "a b c", 1)) == ["long"]
    assert scan_with_rules(("first", "a b", 1), ("second", "a b", 1)) == ["first"]
    assert scan_with_rules(("left", "a b", 2), ("right", "b c", 1)) == ["left", "right"]
    assert scan_with_rules(
        ("end", "c", 3), ("beaten", "a b c", 2), ("inner", "b", 1)
    ) == ["inner", "end"]


@settings(deadline=None, derandomize=True, max_examples=1500)
@for_all(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule_index = data.draw(st.sampled_from(range(len(RULES))))
    pattern = RULES[rule_index].pattern.replace(r"\S+", "word").replace(r"\d", "7")
    phrase = data.draw(st.from_regex(pattern, fullmatch=True))
    assert rule_index in [
        match[0] for match in SCANNER.scan(f"see {phrase}.".encode())[1]
    ]


def test_report_counts_baseline_phrases_at_any_position(spark, given_texts, tmp_path):
    texts = given_texts | {
        -1: "CC-BY-NC-SA, cc_by_nc cc by ncx é CC BY\nNC",
        -2: "UNDER the MIT/license under the mit licenses; Apache License Version 2.0",
        -3: None,
    }
    rows = collect_by_key(
        queries.license_report(spark, write_documents(tmp_path, texts.items())),
        "doc_id",
    )
    for doc_id, text in texts.items():
        lowercased = (text or "").translate(brute.ASCII_LOWER)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        labels_by_pos = {
            pos: label
            for phrase, label in zip(
                queries.BASELINE_LICENSE_PHRASES, ("mit", "apache-2", "cc-by-nc")
            )
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        row = rows[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(labels_by_pos))
        assert row.first_word == min(labels_by_pos, default=None)
        assert row.last_word == max(labels_by_pos, default=None)
        assert row.base_labels == ",".join(sorted(set(labels_by_pos.values())))
        assert set(labels_by_pos.values()) <= set(row.labels.split(","))
        assert (0 < row.score < 1) if row.labels else row.score == 0
    assert rows[-1].labels == "cc-by-nc,cc-by-nc-sa"


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = scan_licenses(odd_docs).collect()
    assert len(rows) == len(edge_case_rows()) and scan_licenses(no_docs).collect() == []
    assert [(row.doc_id, row.labels) for row in rows if row.score] == [(-7, ["mit"])]
