"""Per-stage and end-to-end tests for the corpus pipeline, from raw documents to shards."""

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from reelgauge.scratch import materialize
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    assert_shards_balanced_and_contiguous,
    make_corrupted_text,
    prose,
    table,
    with_clashing_columns,
)

COLUMNS = "doc_id long, text string, source string"
BENCHMARK_QUESTION = prose(15, 500)
CLEAN = set(range(0, 60, 2))
JUNK = set(range(1, 60, 2))
ORIGINAL, COPY, NEAR_COPY, LEAK, NULL, EMPTY, REPEATED = range(100, 107)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [
        (doc_id, int(doc_id not in JUNK))
        for doc_id in [*CLEAN, *JUNK, ORIGINAL, NULL, EMPTY]
    ]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def ids(docs: DataFrame) -> set[int | None]:
    return {doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")}


def test_each_stage_drops_only_expected_documents(spark, folder):
    long_text = prose(30_000, 501)
    texts = {doc_id: prose(60, doc_id) for doc_id in CLEAN} | {
        doc_id: make_corrupted_text(doc_id) for doc_id in JUNK
    }
    texts |= {
        ORIGINAL: long_text,
        COPY: long_text,
        NEAR_COPY: f"{long_text} ba",
        LEAK: f"{prose(50, 502)} {BENCHMARK_QUESTION}",
    }
    texts |= {NULL: None, EMPTY: "", REPEATED: prose(60, 503), None: prose(60, 504)}
    rows = [
        (doc_id, text, "scarce" if doc_id in (0, REPEATED) else None)
        for doc_id, text in texts.items()
    ]
    docs = with_clashing_columns(table(spark, [*rows, rows[-2]], COLUMNS))

    dropped_ids, expected_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialize(stage(spark, docs, folder))
        assert stage_output.dtypes == expected_dtypes
        dropped_ids[name], docs = ids(docs) - ids(stage_output), stage_output
    assert dropped_ids["quality_filter"] == JUNK
    assert dropped_ids["near_dedup"] == {COPY, NEAR_COPY, EMPTY}
    assert dropped_ids["decontamination"] == {LEAK}
    assert {None, NULL} < dropped_ids["source_mix"] < {None, NULL, *CLEAN}
    assert (
        collect_sorted_tuples(docs.filter("source = 'scarce'"), "doc_id")
        == [(0,)] * 3 + [(REPEATED,)] * 3
    )

    shards = materialize(corpus_pipeline.shard(spark, docs, folder))
    assert collect_sorted_tuples(shards.drop("shard", "slot")) == collect_sorted_tuples(
        docs
    )
    assert_shards_balanced_and_contiguous(shards, 24)


def test_empty_input_produces_no_shards(spark, folder):
    table(spark, [], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    shards = corpus_pipeline.run(spark, folder)
    assert (shards.columns, shards.count()) == (
        ["doc_id", "text", "source", "shard", "slot"],
        0,
    )
