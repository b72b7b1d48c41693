"""Skew-aware joins and ordering match the standard results and distribute hot keys across tasks."""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.analysis.engagement import engagement_by_duration, engagement_by_rating
from reelgauge.operators import joins
from reelgauge.operators.facts import SourceFacts
from reelgauge.operators.ordering import (
    assign_range_slices,
    weighted_quantiles,
    with_cumulative_weight,
    with_position,
    with_surrogate_key,
)
from reelgauge.rubric import UNEXPECTEDNESS
from reelgauge.session import session_settings
from reelgauge.sources.inputs import create_small_dataframe
from reelgauge.sources.tables import Table
from tests.building import at_minute
from tests.comparing import assert_same_rows, physical_plan, collect_sorted_tuples


@pytest.fixture
def like_a_cluster(spark, as_in_production, monkeypatch):
    """Configure Spark to shuffle and partition small tables as it would large ones."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        },
    ):
        yield


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_df(spark, n_rows: int, value_column: str) -> DataFrame:
    """Build a DataFrame where a third of the rows are exact duplicates with key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id END AS key"
    return spark.range(0, n_rows, 1, 1).selectExpr(
        key_expr, f"IF(id % 3 = 0, 0, id) AS {value_column}"
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_salted_join_distributes_key_skewed_on_both_sides(spark):
    left = make_skewed_df(spark, 600, "a")
    right = make_skewed_df(spark, 450, "b")
    salted_df = joins.salted_join(left, right, ["key"])
    unsalted_df = left.join(right, "key")
    assert_same_rows(salted_df, unsalted_df)
    assert largest_task_share(unsalted_df) > 0.9
    assert largest_task_share(salted_df) < 0.2


@pytest.mark.usefixtures("like_a_cluster")
def test_salted_join_scans_each_side_once_and_pushes_down_null_key_filter(
    spark, tmp_path
):
    for name in "ab":
        make_skewed_df(spark, 600, name).write.parquet(f"{tmp_path}/{name}")
    plan = physical_plan(
        joins.salted_join(
            *(spark.read.parquet(f"{tmp_path}/{name}") for name in "ab"), ["key"]
        )
    )
    assert "salt" in plan
    assert (
        plan.count("ReadSchema") == plan.count("PushedFilters: [IsNotNull(key)]") == 2
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_salted_join_keeps_all_rows_when_hot_keys_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    left, right = (
        spark.range(120).selectExpr("id % 3 AS key", f"id AS {name}") for name in "ab"
    )
    assert_same_rows(joins.salted_join(left, right, ["key"]), left.join(right, "key"))


@pytest.mark.usefixtures("like_a_cluster")
def test_lookup_join_salts_only_hot_keys(spark):
    df = make_skewed_df(spark, 30_000, "a")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS b")
    [hot_key] = joins.estimate_hot_keys(df, ["key"])
    assert (hot_key.key, hot_key.right_pieces) == ((0,), 1)
    assert hot_key.left_pieces == pytest.approx(20, abs=3)
    assert_same_rows(
        joins.join_lookup(df, lookup_df, ["key"]), df.join(lookup_df, "key")
    )
    assert "salt" not in physical_plan(
        joins.join_lookup(df.filter("key > 0"), lookup_df, ["key"])
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_table_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 500)
    df = spark.range(300).toDF("key")
    for size, is_broadcast in [(10, True), (200, False)]:
        dimension_df = spark.range(size).toDF("key")
        joined_df = joins.join_dimension(df, dimension_df, ["key"])
        assert joined_df.count() == size
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
        assert joins.prefilter(df, dimension_df, ["key"]).count() == (
            size if is_broadcast else 300
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_merged_table_read_has_balanced_partitions_without_aqe(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), key=["key"])
    table.append(
        spark.range(30_000).selectExpr(
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "1 AS value"
        )
    )
    table.upsert(spark.range(1, 300, 3).selectExpr("id AS key", "0 AS value"))
    assert "BroadcastHashJoin" in physical_plan(table.read())
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert "SortMergeJoin" in physical_plan(table.read())
        assert collect_sorted_tuples(table.read(), "count(*)", "sum(value)") == [
            (30_000, 29_900)
        ]
        assert largest_task_share(table.read()) < 0.15
        table.upsert(create_small_dataframe(spark, [(0, 0)], table.schema))
        assert table.read().count() == 20_001


def test_value_range_preserves_exact_timestamps(spark):
    df = create_small_dataframe(
        spark, [(at_minute(5),), (None,), (at_minute(1),)], "moment timestamp"
    )
    assert joins.value_range(df, "moment") == (at_minute(1), at_minute(5))
    assert joins.value_range(df.limit(0), "moment") == (None, None)


def test_reports_aggregate_ten_billion_fact_rows_without_materializing_them(spark):
    base_df = spark.range(100_000)
    facts = SourceFacts(
        base_df.selectExpr(
            "'7' AS id", "'en' AS lang", "22L AS duration", "id AS video_plays"
        ),
        base_df.selectExpr("7L AS video_id", f"1 + id % 2 AS {UNEXPECTEDNESS}"),
    )
    assert collect_sorted_tuples(engagement_by_duration(facts, ["video_plays"])) == [
        (22, 10**10, 49_999.5)
    ]
    by_rating_df = engagement_by_rating(facts, [UNEXPECTEDNESS], ["video_plays"])
    assert collect_sorted_tuples(by_rating_df.drop("rating")) == [
        (1, 5 * 10**9, 49_999.5),
        (2, 5 * 10**9, 49_999.5),
    ]


def test_surrogate_keys_are_consecutive_regardless_of_partitioning(spark):
    names_df = spark.range(2000).selectExpr("nullif(string(id), '0') AS name")
    keyed_df = with_surrogate_key(names_df, ["name"], "key")
    assert collect_sorted_tuples(keyed_df, "key") == [(key,) for key in range(1, 2001)]
    assert_same_rows(
        with_surrogate_key(names_df.repartition(7), ["name"], "key"), keyed_df
    )
    assert "SinglePartition" not in physical_plan(keyed_df)


def test_positions_follow_sort_order(spark):
    numbered_df = with_position(
        spark.range(2000).repartition(5), [F.desc("id")], "position"
    )
    assert collect_sorted_tuples(numbered_df) == [
        (row_id, 2000 - row_id) for row_id in range(2000)
    ]
    assert "SinglePartition" not in physical_plan(numbered_df)


@pytest.mark.usefixtures("like_a_cluster")
def test_range_slices_stay_balanced_when_hot_key_values_are_clustered(spark):
    df = spark.range(6000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "1e9 + id / 1e3 AS value"
    )
    slice_sizes = collect_sorted_tuples(
        assign_range_slices(df, ["key", "value"]).groupBy("slice").count(), "count"
    )
    assert max(slice_sizes) < (2 * 6000 / 16,)


@pytest.mark.usefixtures("like_a_cluster")
def test_cumulative_weights_and_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    values = np.concatenate(
        [rng.integers(-5, 5, 100), rng.integers(10_000, 10_300, 100), [2**62, -(2**62)]]
    )
    weights = rng.integers(1, 9, len(values))
    df = create_small_dataframe(
        spark,
        [("all", *pair) for pair in zip(values, weights)],
        "name string, value long, weight long",
    )
    cumulative_df = with_cumulative_weight(
        assign_range_slices(df, ["name", "value"]), ["name"], "value"
    )
    assert collect_sorted_tuples(cumulative_df, "value", "below", "up_to", "total") == [
        (
            value,
            weights[values < value].sum(),
            weights[values <= value].sum(),
            weights.sum(),
        )
        for value in sorted(values)
    ]
    expected_quantiles = np.quantile(
        values.repeat(weights), [0.25, 0.9, 1], method="inverted_cdf"
    )
    quantiles_df = weighted_quantiles(
        df, ["name"], "value", {"p25": 0.25, "p90": 0.9, "top": 1}
    )
    assert collect_sorted_tuples(quantiles_df) == [
        ("all", weights.sum(), *expected_quantiles)
    ]
