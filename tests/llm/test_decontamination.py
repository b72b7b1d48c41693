"""Tests for phrase and proximity search in the positional index, checked against a brute-force reference."""

import random
import re

import pytest
from pyspark import Broadcast, SparkContext

from reelgauge.llm import queries
from reelgauge.llm.decontamination import (
    drop_contaminated,
    measure_contamination,
    summarize_passages,
)
from reelgauge.llm.phrase_index import build_index, find_passages, indexed_documents
from reelgauge.llm.text import WORD_PATTERN
from reelgauge.scratch import materialize
from tests.comparing import assert_same_rows, physical_plan, collect_sorted_tuples
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    prose,
    table,
    with_clashing_columns,
)

ITEM_COLUMNS = "item_id long, text string"


def find_earliest_phrase_end(words: list[str], start: int, phrase: list[str]) -> float:
    """Return the earliest exclusive end of a phrase match at ``start``, allowing gaps, or infinity if none exists."""
    try:
        end = words.index(phrase[0], start, start + 1) + 1
        for word in phrase[1:]:
            end = words.index(word, end) + 1
    except ValueError:
        return float("inf")
    return end


def reference_contamination(
    text: str, items: list[str], phrase_words: int, slop: int
) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    exact_positions = set()
    near_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(str.split, items)):
        size = min(len(item), phrase_words)
        for phrase in [
            item[offset : offset + size]
            for offset in range(len(item) - size + 1)
            if item
        ]:
            for start in range(len(words)):
                end = find_earliest_phrase_end(words, start, phrase)
                if end <= start + size + slop:
                    near_positions.update(range(start, end))
                if end == start + size:
                    exact_positions.update(range(start, end))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(exact_positions),
        len(near_positions),
        sorted(matched_item_ids),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_search_across_segments_and_blocks_matches_brute_force(spark, slop):
    rng = random.Random(slop)
    texts = [
        " ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 40)))
        for _ in range(80)
    ]
    items = [
        " ".join(rng.choices("abcde", k=size)) for size in (0, 2, 3, 3, 4, 5, 6, 9, 12)
    ] + ["a a a a a", "z"]
    index = materialize(build_index(documents(spark, texts), segment_bytes=20_000))
    passages = find_passages(
        index, table(spark, enumerate(items), ITEM_COLUMNS), 4, slop, block_bytes=40
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 4, slop))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(summarize_passages(indexed_documents(index), passages))
        == expected
    )


def test_passages_report_span_and_exact_match_flag(spark):
    texts = [
        "So: One, two; THREE four five.",
        "one two um three",
        "one two",
        "three four",
    ]
    index = build_index(documents(spark, texts).coalesce(1))
    assert "Exchange" not in physical_plan(index)
    items = table(
        spark, [("q", "one two three four five")], "item_id string, text string"
    )
    assert collect_sorted_tuples(
        find_passages(materialize(index), items, 3, slop=1)
    ) == [(0, "q", 1, 6, True), (1, "q", 0, 4, False)]


def test_broadcasts_one_item_block_at_a_time(spark, monkeypatch):
    events = []
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("sent") or broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast_var: events.append("freed") or destroy(broadcast_var),
    )
    index = materialize(build_index(documents(spark, ["a b c d"])))
    passages = find_passages(
        index,
        table(spark, enumerate(["a b", "b c", "c d"]), ITEM_COLUMNS),
        block_bytes=3,
    )
    assert events == ["sent", "freed"] * 3
    assert collect_sorted_tuples(passages, "item_id", "start") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_handles_single_repeated_word_in_items_and_text(spark):
    items = table(spark, [(1, "0 " * 5000), (2, "0 " * 3)], ITEM_COLUMNS)
    contamination = measure_contamination(documents(spark, ["0 " * 100_000]), items)
    assert collect_sorted_tuples(contamination, "n_hit", "item_ids") == [
        (100_000, [1, 2])
    ]


def test_handles_edge_case_rows(spark):
    item = prose(12, 1, "x y z")
    rows = [
        (1, None),
        (2, "..."),
        (3, f"{prose(60_000, 2)} {item}"),
        (4, "É"),
        (4, "É"),
        (5, "é"),
        (None, item),
    ]
    items = table(
        spark, [(7, item), (7, item), (None, "É"), (8, None), (9, "")], ITEM_COLUMNS
    )
    docs = with_clashing_columns(table(spark, rows))
    assert collect_sorted_tuples(
        measure_contamination(docs, with_clashing_columns(items), slop=0)
    ) == [
        (None, 12, 0, 0, []),
        (1, 0, 0, 0, []),
        (2, 0, 0, 0, []),
        (3, 60_012, 12, 12, [7]),
        *[(4, 1, 1, 1, [])] * 2,
        (5, 1, 0, 0, []),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs, items)
    ) == collect_sorted_tuples(docs.filter("doc_id IS NULL OR doc_id IN (1, 2, 5)"))


def test_handles_empty_tables(spark):
    assert collect_sorted_tuples(
        measure_contamination(documents(spark, ["a b"]), table(spark, [], ITEM_COLUMNS))
    ) == [(0, 2, 0, 0, [])]
    assert measure_contamination(
        documents(spark, []), table(spark, [(1, "a")], ITEM_COLUMNS)
    ).isEmpty()


@pytest.mark.usefixtures("as_in_production")
def test_query_matches_sql(spark, small):
    expected = run_corpus_sql(queries.EXACT_BENCHMARK_OVERLAP_SQL, small)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_overlap(spark, small), expected, ignore=["n_near"]
    )
