"""Tests for license detection rules and overlap resolution. All license notices are synthetic."""

import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from reelgauge.llm import queries
from reelgauge.llm.license_rules import RULES, Rule
from reelgauge.llm.license_scan import scan_licenses
from tests.comparing import assert_same_rows, physical_plan, collect_sorted_tuples
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    prose,
    table,
    with_clashing_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "GNU Lesser General Public License": ["gpl", "lgpl"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1-or-later"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": ["gpl", "gpl-2.0-or-later"],
    "Dual-licensed: AGPLv3 and MPL 2.0": ["agpl-3.0", "dual-licensed", "mpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "a Creative Commons Attribution-NonCommercial-ShareAlike license": ["cc-by-nc-sa"],
    "the 3-clause BSD license": ["bsd-3-clause"],
    "Neither the name of Example Org nor its members may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "© 2021 Exemple. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "Sie fährt mit dem Zug; submit license forms to the general public.": [],
}


def test_every_rule_match_contains_a_rule_keyword():
    assert len(RULES) > 250
    for rule in RULES:

        @given(st.from_regex(rule.pattern.replace("[^<>]+", "word"), fullmatch=True))
        @settings(
            max_examples=12,
            deadline=None,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        def assert_contains_keyword(text):
            assert set(text.split()) & set(rule.keywords), rule

        assert_contains_keyword()


def test_assigns_most_specific_labels_to_notices(spark):
    scanned = scan_licenses(documents(spark, NOTICES))
    assert not re.findall("Python|Arrow|Pandas", physical_plan(scanned))
    assert physical_plan(scanned).count("Exchange") == 1
    assert (
        dict(
            zip(
                NOTICES,
                (
                    labels
                    for _, labels in collect_sorted_tuples(scanned, "doc_id", "labels")
                ),
            )
        )
        == NOTICES
    )


def test_overlaps_are_resolved_by_priority_then_containment_then_rule_order(spark):
    patterns = [
        ("a b", 50),
        ("a b", 50),
        ("a b c", 50),
        ("c d", 50),
        ("x", 90),
        ("d x", 20),
        ("x y", 20),
        ("y y", 20),
    ]
    rules = [
        Rule(f"r{n}", tuple(pattern[0]), pattern, priority)
        for n, (pattern, priority) in enumerate(patterns)
    ]
    scanned = scan_licenses(
        documents(spark, ["a b", "a b c d", "d x y", "y y y", "ab"]), rules
    )
    unsuppressed_expr = "transform(filter(detections, d -> NOT d.suppressed), d -> concat_ws(' ', d.label, d.start, d.end))"
    assert collect_sorted_tuples(
        scanned, "doc_id", unsuppressed_expr, "size(detections)", "score"
    ) == [
        (0, ["r0 0 2"], 2, 0.5),
        (1, ["r2 0 3", "r3 2 4"], 4, 0.5),
        (2, ["r4 1 2"], 3, 0.9),
        (3, ["r7 0 2", "r7 1 3"], 2, 0.2),
        (4, [], 0, 0),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prose(50_000, 0)} {'MIT_license ' * 3000}"),
        *[(4, "<1>apache<2>license")] * 2,
    ]
    scanned = scan_licenses(
        with_clashing_columns(
            table(spark, [*rows, (5, "émit license"), (None, "WTFPL")])
        )
    )
    assert collect_sorted_tuples(
        scanned,
        "doc_id",
        "n_words",
        "size(filter(detections, d -> d.lasting))",
        "labels",
    ) == [
        (None, 1, 0, ["wtfpl"]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 56_000, 3000, ["mit"]),
        (4, 4, 0, []),
        (5, 2, 0, []),
    ]
    assert collect_sorted_tuples(
        scan_licenses(table(spark, [(1, "mit license")] * 2)), "size(detections)"
    ) == [(1,)]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_texts_with_duplicate_or_null_ids_are_labelled_independently(spark):
    docs = table(
        spark,
        [
            (doc_id, text)
            for doc_id in (None, 1)
            for text in ("WTFPL", "MIT License", "no such notice")
        ],
    )
    expected_per_id = [(1, ["wtfpl"]), (2, ["mit"]), (3, [])]
    expected = [(doc_id, *result) for doc_id in (None, 1) for result in expected_per_id]
    assert (
        collect_sorted_tuples(scan_licenses(docs), "doc_id", "n_words", "labels")
        == expected
    )


@pytest.mark.usefixtures("as_in_production")
def test_query_matches_sql_and_preserves_base_labels(spark, small):
    scanned = queries.license_scan(spark, small)
    assert_same_rows(
        scanned,
        run_corpus_sql(queries.BASE_LICENSES_SQL, small),
        ignore=["labels", "score"],
    )
    label_rows = collect_sorted_tuples(
        scanned.where("n_base > 0"), "split(base_labels, ',')", "split(labels, ',')"
    )
    assert label_rows
    assert all(set(base_labels) <= set(labels) for base_labels, labels in label_rows)
