"""Tests for source mixing: per-source targets, upsampling and training order."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from reelgauge.errors import InvalidInputError
from reelgauge.llm import queries, recipe
from reelgauge.llm.mixing import (
    apply_mix,
    measure_documents,
    create_schedule_table,
    plan_mix,
    summarize_mix,
)
from reelgauge.session import session_settings
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import run_corpus_sql, table, with_clashing_columns

COLUMNS = "doc_id long, text string, source string"


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    low, high = 0.0, 3.0 * sum(sizes.values())
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 3 * size)
            for source, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, scale)
        )
    return targets


def assert_meets_targets(summary: DataFrame) -> None:
    rows = summary.collect()
    rows_by_source = {
        row.source: [other for other in rows if other.source == row.source]
        for row in rows
    }
    targets = reference_targets(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.size * len(row.steps) <= 3 * row.size
            for row in source_rows
        )
    steps = sorted(step for row in rows for step in row.steps)
    assert steps == list(range(len(steps)))


def test_redistributes_small_source_shortfall_to_other_sources(spark):
    counts = {"Z": 2, "a": 150, "b": 40, "é": 30, "￿": 1, "😀": 60, None: 35}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = table(
        spark,
        [
            (doc_id, "word " * (1 + doc_id % 9), source)
            for doc_id, source in enumerate(sources)
        ],
        COLUMNS,
    )
    assert_meets_targets(
        summarize_mix(recipe.plan_curriculum(with_clashing_columns(docs)))
    )


def test_sampling_follows_schedules_regardless_of_partitioning(spark):
    schedules = {"fading": (3, 1, 0, 0), "steady": (1,), "late": (0, 0, 4)}
    sources = [*schedules, "unscheduled"]
    sizes = measure_documents(
        table(
            spark,
            [(doc_id, "one two", sources[doc_id % 4]) for doc_id in range(1200)],
            COLUMNS,
        )
    )
    mix = plan_mix(sizes, create_schedule_table(spark, schedules), budget=3000)
    draws = collect_sorted_tuples(mix.draws, "step", "position", "doc_id", "epoch")
    assert [draw[1:] for draw in draws] == sorted(draw[1:] for draw in draws)

    progress = np.linspace(0, 1, 6001)
    cumulative_weights = np.cumsum(
        [
            np.interp(progress, np.linspace(0, 1, len(w)), w)
            for w in [*schedules.values(), [0]]
        ],
        axis=1,
    )
    for index in (600, 2000, 3000, 4500, 6000):
        draw_counts = np.bincount(
            [
                doc_id % 4
                for _, position, doc_id, _ in draws
                if position <= progress[index]
            ],
            minlength=4,
        )
        assert 2 * draw_counts == pytest.approx(
            3000 * cumulative_weights[:, index] / cumulative_weights[:, -1].sum(), abs=2
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        repartitioned_mix = plan_mix(
            sizes.repartition(2), create_schedule_table(spark, schedules), budget=3000
        )
    assert collect_sorted_tuples(repartitioned_mix.draws) == collect_sorted_tuples(
        mix.draws
    )


def test_edge_case_rows_follow_training_order_and_preserve_schema(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (3, "word " * 60_000, None),
        *[(4, "twice", "a")] * 2,
        (None, "lost", "a"),
    ]
    docs = with_clashing_columns(table(spark, rows, COLUMNS))
    mix = recipe.plan_curriculum(docs)
    summary_rows = collect_sorted_tuples(summarize_mix(mix), "doc_id", "size", "taken")
    assert summary_rows == [(1, 0, 0), (2, 0, 0), (3, 60_000, 60_000), (4, 1, 3)]
    mixed_docs = apply_mix(docs, mix)
    assert mixed_docs.schema == docs.schema
    assert [row.doc_id for row in mixed_docs.collect()] == [
        doc_id for _, doc_id in collect_sorted_tuples(mix.draws, "step", "doc_id")
    ]


def test_deduplicates_to_longest_row_per_id_with_map_and_variant_columns(spark):
    rows = [
        (1, "short", "a"),
        *[(1, "a bit longer", "a")] * 2,
        (2, "one two", None),
        (2, "three four", "a"),
    ]
    docs = table(spark, rows, COLUMNS).selectExpr(
        "*", "map('k', text) AS tags", "parse_json('[1]') AS extra"
    )
    mix = recipe.plan_curriculum(docs)
    assert collect_sorted_tuples(
        summarize_mix(mix), "doc_id", "source", "size", "taken"
    ) == [(1, "a", 3, 3), (2, "a", 2, 2)]
    mixed_rows = collect_sorted_tuples(
        apply_mix(docs, mix), "doc_id", "tags['k']", "to_json(extra)"
    )
    assert mixed_rows == [(1, "a bit longer", "[1]"), (2, "three four", "[1]")]


def test_empty_input_returns_empty_mix(spark):
    assert summarize_mix(recipe.plan_curriculum(table(spark, [], COLUMNS))).isEmpty()


@pytest.mark.parametrize("schedule", [(), (1, -1), (float("nan"),)])
def test_rejects_invalid_schedule(spark, schedule):
    with pytest.raises(InvalidInputError, match="schedule"):
        create_schedule_table(spark, {"a": schedule})


@pytest.mark.usefixtures("as_in_production")
def test_query_meets_every_target(spark, tiny):
    summary = queries.source_mix(spark, tiny)
    assert_meets_targets(summary)
    rows = run_corpus_sql("FROM documents ORDER BY doc_id", tiny).to_pylist()
    assert collect_sorted_tuples(summary, "doc_id", "size") == [
        (row["doc_id"], len(row["text"].encode().split())) for row in rows
    ]
