"""Tests for license detection. The notices are synthetic but use standard license wording."""

import re
from random import Random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tapewatch.llm.licenses import (
    CONFIDENCE_BY_KIND,
    LicenseRule,
    parse_rules,
    scan_licenses,
    load_default_rules,
)
from tests.llm.corpus import documents
from tests.tables import get_physical_plan, values

RULES = load_default_rules()
LICENSE_NOTICES = {
    "Released under the MIT License.": (["mit"], 0.9),
    "// SPDX-License-Identifier: GPL-2.0-or-later": (["gpl-2.0-or-later"], 1.0),
    "the GNU Lesser General Public License, version 2.1": (["lgpl-2.1"], 0.6),
    "under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either"
    " version 3 of the License, or (at your option) any later version.": (
        ["gpl-3.0-or-later"],
        0.9,
    ),
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": (["cc-by-nc-sa"], 1.0),
    "Dual-licensed: Apache License, Version 2.0 or the MIT license": (
        ["apache-2.0", "dual-license", "mit"],
        0.6,
    ),
    "This code is not licensed under the MIT License.": ([], 0.0),
    "Copyright (c) 2021 Nobody. Tous droits réservés.": (
        ["all-rights-reserved", "copyright"],
        0.3,
    ),
    "Please submit license plates to the Apache tribe's general public office": (
        [],
        0.0,
    ),
    "émit license, mit licenses, MİT LİCENSE": ([], 0.0),
}


def sample_matches(rule):
    samples = set()

    @settings(
        max_examples=4,
        database=None,
        derandomize=True,
        phases=[Phase.generate],
        deadline=None,
    )
    @given(
        st.from_regex(
            rule.pattern,
            fullmatch=True,
            alphabet="abcdefghijklmnopqrstuvwxyz0123456789© ",
        )
    )
    def collect(text):
        samples.add(text)

    collect()
    return sorted(samples)


def brute_force_detections(text, rules):
    normalized = b" " + b" ".join(
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    )
    normalized, ranks = normalized.decode(), [
        list(CONFIDENCE_BY_KIND).index(rule.kind) for rule in rules
    ]
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_id,
        )
        for rule_id, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?![^ ])", normalized)
    ]

    def suppresses(detection, other):
        (start, end, rule_id), (other_start, other_end, other_rule_id) = (
            detection,
            other,
        )
        if ranks[rule_id] != ranks[other_rule_id]:
            return (
                ranks[rule_id] < ranks[other_rule_id]
                and start < other_end
                and other_start < end
            )
        return (
            start <= other_start
            and other_end <= end
            and (detection[:2] != other[:2] or rule_id < other_rule_id)
        )

    return sorted(
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def assert_matches_brute_force(spark, texts, rules):
    scanned_rows = (
        scan_licenses(documents(spark, enumerate(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [(d.first_word, d.end_word, d.rule, d.suppressed) for d in row.detections]
        for row in scanned_rows
    ]
    assert actual == [brute_force_detections(text, rules) for text in texts]
    return actual


def test_keyword_prefilter_keeps_all_rule_matches(spark):
    samples = [text for rule in RULES for text in sample_matches(rule)]
    rng = Random(1)
    texts = samples + [", ".join(rng.choices(samples, k=6)).upper() for _ in range(100)]
    detections_per_doc = assert_matches_brute_force(spark, texts, RULES)
    assert (
        len(
            {
                rule_id
                for detections in detections_per_doc
                for _, _, rule_id, _ in detections
            }
        )
        == len(RULES)
        > 250
    )


def test_suppression_matches_brute_force(spark):
    rng = Random(2)
    patterns = [" ".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(14)]
    rules = [
        LicenseRule(rng.choice(list(CONFIDENCE_BY_KIND)[1:4]), "x", pattern[0], pattern)
        for pattern in patterns
    ]
    assert_matches_brute_force(
        spark, [" ".join(rng.choices("aabbc", k=30)) for _ in range(100)], rules
    )


def test_labels_and_scores_notices_without_python_udfs_or_joins(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(LICENSE_NOTICES)))
    assert [row[1:] for row in values(scanned_df, "doc_id", "labels", "score")] == list(
        LICENSE_NOTICES.values()
    )
    assert not re.search("Python|Pandas|Arrow|Join", get_physical_plan(scanned_df))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "MIT license"),
        (3, "MIT license"),
        (None, "mit license"),
    ]
    rows.append((4, "word " * 200_000 + "mit license " * 20_000))
    scanned_df = scan_licenses(documents(spark, rows, clashing=True)).selectExpr(
        "*", "size(detections) AS found"
    )
    assert values(scanned_df, "doc_id", "n_words", "found", "labels", "score") == [
        (1, 0, 0, [], 0),
        (2, 0, 0, [], 0),
        (3, 2, 1, ["mit"], 0.6),
        (4, 240_000, 20_000, ["mit"], 0.6),
        (None, 2, 1, ["mit"], 0.6),
    ]


def test_handles_empty_corpus_or_rule_set(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert values(
        scan_licenses(documents(spark, [(1, "mit license")]), []), "n_words", "labels"
    ) == [(2, [])]


def test_rejects_unknown_rule_kind():
    with pytest.raises(ValueError):
        parse_rules("[rumour]\nmit mit mit")
