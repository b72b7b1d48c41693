"""Tests for batching, skew-aware joins, sampling and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgauge.llm import joins
from reelgauge.llm.batches import split_batches, split_words
from reelgauge.llm.components import connected_components, spanning_edges
from reelgauge.llm.joins import Groups, join_by_id
from reelgauge.llm.sampling import bounded_sample
from reelgauge.session import session_settings
from tests.comparing import physical_plan, collect_sorted_tuples
from tests.llm.corpus import documents, find_connected_components, table


def test_split_batches_preserves_rows_and_order():
    texts = ["x" * 30_000, None, "y" * 3000, "", "z" * 3000, "w"]
    batches = list(split_batches([pa.record_batch({"text": texts})], budget=5000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert [len(batch) for batch in batches] == [1, 2, 2, 1]


def test_splits_words_on_ascii_whitespace_only():
    vocabulary, codes, row_indices = split_words(
        pa.array([" a\tb\x0b a ", "", "\n", "a b\x1c"])
    )
    assert list(zip(row_indices, vocabulary.take(codes).to_pylist())) == [
        (0, "a"),
        (0, "b"),
        (0, "a"),
        (3, "a b\x1c"),
    ]


def test_skewed_group_is_spread_across_partitions(spark):
    members = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        groups = Groups(
            members.groupBy("key").count().toDF("key", "n_members"), ["key"]
        )
        joined = collect_sorted_tuples(
            groups.attach(members, "id"), "id", "n_members", "spark_partition_id()"
        )
    assert [row[:2] for row in joined] == [
        (n, 1 if n % 3 else 3000) for n in range(9000)
    ]
    assert max(Counter(partition_id for *_, partition_id in joined).values()) < 1200


@pytest.mark.parametrize("limit", [0, 10])
def test_broadcasts_ids_only_within_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched = join_by_id(
            documents(spark, "abc").select("text", "doc_id"),
            spark.range(2).toDF("doc_id"),
            "left_anti",
        )
        assert ("Broadcast" in physical_plan(unmatched)) == bool(limit)
    assert collect_sorted_tuples(unmatched) == [("c", 2)]


def test_sample_is_bounded_per_stratum_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 4 THEN 'rare' WHEN id > 9 THEN 'common' END AS lang"
    )
    sample, multi_partition_sample = (
        collect_sorted_tuples(
            bounded_sample(df.repartition(n), "id", 500, per="lang"), "id"
        )
        for n in (1, 5)
    )
    assert sample == multi_partition_sample
    assert 480 < len(sample) - 4 <= 500
    assert sample[:4] == [(0,), (1,), (2,), (3,)]


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
@settings(deadline=None)
def test_spanning_edges_preserve_connectivity(edges):
    roots_by_node = dict(
        spanning_edges(np.array(edges, np.int64).reshape(-1, 2)).tolist()
    )
    assert roots_by_node == {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(60)] + [(999, n) for n in range(100, 400)]
    edges += [tuple(rng.sample(range(-90, 0), 2)) for _ in range(70)]
    components = connected_components(
        table(spark, [*edges, (7, 7), (None, 3)], "a long, b long")
    )
    assert dict(collect_sorted_tuples(components)) == find_connected_components(edges)
