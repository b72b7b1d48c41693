"""Tests that compare catalog queries with their reference SQL."""

import inspect

import pytest

from reelgauge.errors import InvalidInputError
from reelgauge.operators import joins
from reelgauge.queries import catalog, correlation, engagement, metadata, steps
from tests.building import write_tables
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples

QUERIES = catalog()

# Language surrogate key values are arbitrary, so these statements omit them.
SQL_WITHOUT_KEYS = {
    "lookup_lang": steps.LOOKUP_LANG_WITHOUT_KEYS_SQL,
    "merge_fact_changes": metadata.MERGED_FACT_WITHOUT_KEYS_SQL,
}
REFERENCE_SQL = SQL_WITHOUT_KEYS | {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_sql(REFERENCE_SQL[name], data_dir),
        ignore=["lang_id"],
    )


@pytest.mark.usefixtures("as_in_production")
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_sql_on_sample_tables(spark, tiny, name):
    assert_query_matches_sql(spark, name, tiny)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_sql_on_edge_case_tables(spark, awkward, monkeypatch, name):
    # Lower the thresholds to exercise the code paths for skewed keys and dimensions too large to broadcast.
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_query_matches_sql(spark, name, awkward)


def test_join_raises_on_invalid_metadata_id(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="'abc'"):
        steps.join_scores(
            spark, write_tables(tmp_path, {"video_metadata": [{"id": "abc"}]})
        )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_approximate_spearman_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(correlation.EXACT_SPEARMAN_MATRIX_SQL, data_dir)
    assert_same_rows(
        correlation.approx_spearman_matrix(spark, data_dir), exact, tolerance=0.01
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_approximate_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(
        tuple(row.values())
        for row in run_sql(engagement.EXACT_DISTINCT_CREATORS_SQL, data_dir).to_pylist()
    )
    estimated = collect_sorted_tuples(
        engagement.approx_distinct_creators(spark, data_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
