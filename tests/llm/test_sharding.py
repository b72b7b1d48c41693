"""Tests that the two-pass shuffle matches Fisher-Yates and outputs every row exactly once."""

import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelgauge.errors import InvalidInputError
from reelgauge.llm import queries, sharding
from reelgauge.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.comparing import physical_plan, collect_sorted_tuples
from tests.llm.corpus import (
    assert_shards_balanced_and_contiguous,
    run_corpus_sql,
    documents,
    prose,
    table,
    with_clashing_columns,
)


def swapped_in_place(picks: list[int]) -> list[int]:
    values = list(range(len(picks)))
    for step in reversed(range(len(picks))):
        values[step], values[picks[step]] = values[picks[step]], values[step]
    return values


def test_fisher_yates_matches_in_place_reference(spark):
    rng = random.Random(0)
    cases = [[rng.randint(0, step) for step in range(n)] for n in [*range(30), 5000]]
    cases += [[0] * 64, list(range(64)), [0, *range(64)]]
    shuffled = table(spark, enumerate(cases), "n int, picks array<int>").select(
        "n", fisher_yates(F.col("picks"))
    )
    assert collect_sorted_tuples(shuffled) == list(
        enumerate(map(swapped_in_place, cases))
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, map(str, range(600)))
    single_partition, multi_partition, reseeded = (
        collect_sorted_tuples(
            shuffle_into_shards(
                docs.repartition(n_partitions), 2, seed, bucket_bytes=30_000
            ),
            "doc_id",
            "shard * 300 + slot",
        )
        for n_partitions, seed in [(1, 0), (4, 0), (1, 1)]
    )
    assert single_partition == multi_partition
    assert sorted(position for _, position in single_partition) == list(range(600))
    assert (
        np.abs(
            np.corrcoef(
                [*zip(*single_partition), [position for _, position in reseeded]]
            )
            - np.eye(3)
        ).max()
        < 0.15
    )


def test_preserves_edge_case_rows_and_spreads_duplicates_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_REPEATS_PER_RUN", 16)
    rows = [
        (None, None),
        (None, None),
        (1, ""),
        (1, None),
        (2, prose(50_000, 0)),
        *[(3, "again")] * 100,
    ]
    docs = with_clashing_columns(table(spark, rows)).withColumns(
        {"shard": F.lit("old"), "tags": F.expr("map(1, 2)")}
    )
    shards = shuffle_into_shards(docs, 5)
    assert not re.findall(
        "Python|Arrow|Pandas|SinglePartition|Broadcast", physical_plan(shards)
    )
    assert collect_sorted_tuples(
        shards.drop("shard", "slot", "tags")
    ) == collect_sorted_tuples(docs.drop("shard", "tags"))
    assert_shards_balanced_and_contiguous(shards, 5)
    assert (
        len(
            set(
                collect_sorted_tuples(
                    shards.selectExpr("text", "spark_partition_id()").where(
                        "text = 'again'"
                    )
                )
            )
        )
        == 5
    )


def test_supports_duplicate_rows_with_variant_columns(spark):
    texts = ["[1]", "[1]", "[1]", "[2]", None]
    shards = shuffle_into_shards(
        documents(spark, texts).selectExpr("parse_json(text) AS extra"), 2
    )
    assert collect_sorted_tuples(shards, "to_json(extra)") == collect_sorted_tuples(
        documents(spark, texts), "text"
    )
    assert_shards_balanced_and_contiguous(shards, 2)


@pytest.mark.parametrize("n_docs", [0, 2, 90])
def test_writes_each_shard_in_slot_order(spark, tmp_path, n_docs):
    docs = documents(spark, map(str, range(n_docs)))
    shards = write_shards(docs, f"{tmp_path}/shards", 4, bucket_bytes=3000)
    assert collect_sorted_tuples(shards, "doc_id", "text") == collect_sorted_tuples(
        docs
    )
    assert_shards_balanced_and_contiguous(shards, 4)
    for shard_dir in Path(tmp_path, "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_rejects_zero_shards(spark):
    with pytest.raises(InvalidInputError, match="n_shards"):
        shuffle_into_shards(documents(spark, []), 0)


@pytest.mark.usefixtures("as_in_production")
def test_query_output_matches_source_sizes_and_checksums(spark, tiny):
    shards = queries.shuffled_shards(spark, tiny)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in run_corpus_sql("FROM documents", tiny).to_pylist()
    }
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert collect_sorted_tuples(shards, "doc_id", "size", "text_crc32") == expected
    assert_shards_balanced_and_contiguous(shards, 24)
