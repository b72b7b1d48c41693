"""Tests for exact deduplication, checked against a reference that groups by the full text."""

from collections import defaultdict

import pytest

from reelgauge.llm import joins, queries
from reelgauge.llm.exact_dedup import mark_duplicates
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    prose,
    table,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("ignore_case", [True, False])
def test_duplicate_groups_match_full_text_grouping(spark, monkeypatch, ignore_case):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 1000 * ignore_case)
    long_text = prose(40_000, 1)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a\0",
        "aé",
        "aÉ",
        "Aé",
        "aè",
        "ß😀",
        "ß😁",
        "ß😀",
        *["one of many"] * 300,
    ]
    texts += [
        f"{long_text}a",
        f"{long_text}b",
        f"{long_text}A",
        f"{long_text}a",
        f"x{long_text}",
        f"y{long_text}",
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        text_bytes = (text or "").encode()
        groups[text_bytes.lower() if ignore_case else text_bytes].append(doc_id)
    expected = sorted(
        (n, ids[-1], len(ids), n == ids[-1]) for ids in groups.values() for n in ids
    )
    # A two-byte radix digit splits a multi-byte UTF-8 character.
    marked = mark_duplicates(
        with_clashing_columns(documents(spark, texts)), ignore_case, first_digit_bytes=2
    )
    assert collect_sorted_tuples(marked, *RESULT_COLUMNS) == expected


def test_handles_duplicate_rows_and_null_ids(spark):
    marked = mark_duplicates(
        table(spark, [(1, "a"), (2, "A"), (2, "A"), (None, "a"), (None, None)])
    )
    assert collect_sorted_tuples(marked) == [
        (None, None, 1, True, ""),
        (None, None, 1, True, "a"),
        (1, 2, 3, False, "a"),
        *[(2, 2, 3, True, "a")] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.usefixtures("as_in_production")
def test_query_matches_sql(spark, tiny):
    assert_same_rows(
        queries.exact_dedup(spark, tiny), run_corpus_sql(queries.EXACT_DEDUP_SQL, tiny)
    )
