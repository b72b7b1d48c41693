"""Tests for table storage, input validation and scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelgauge.errors import InvalidInputError, ReelgaugeError
from reelgauge.scratch import IterationCheckpointer, materialize, create_scratch_folder
from reelgauge.session import run_concurrently, session_settings
from reelgauge.sources import inputs, tables
from reelgauge.sources.inputs import collect_config_table, create_small_dataframe
from reelgauge.sources.tables import Table, read_table
from tests.comparing import physical_plan, collect_sorted_tuples

COLUMNS = "id long, name string"


@pytest.fixture
def rows(spark):
    def make_df(*values: tuple) -> DataFrame:
        return create_small_dataframe(spark, values, COLUMNS)

    return make_df


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, f"{tmp_path}/odd [name] {{1}}", StructType.fromDDL(COLUMNS), key=["id"]
    )


def test_create_initializes_empty_table_and_preserves_existing_data(spark, table, rows):
    assert not table.exists()
    table.create()
    assert Table(spark, table.path).read().dtypes == [
        ("id", "bigint"),
        ("name", "string"),
    ]
    table.append(rows((1, "a")))
    table.create()
    assert collect_sorted_tuples(table.read()) == [(1, "a")]


def test_append_keeps_duplicates_but_is_idempotent_per_load_id(table, rows):
    for load_id in ("first", "first", "second"):
        table.append(rows((1, "a"), (None, None)), load_id)
    assert collect_sorted_tuples(table.read()) == [(None, None)] * 2 + [(1, "a")] * 2


def test_replace_leaves_earlier_snapshots_and_versions_readable(table, rows):
    table.replace(rows((1, "a"), (2, "b")), "monday")
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 2"), "tuesday")
    assert (table.version(), collect_sorted_tuples(table.read())) == (
        "tuesday",
        [(2, "b")],
    )
    assert (
        collect_sorted_tuples(snapshot_df)
        == collect_sorted_tuples(table.read("monday"))
        == [(1, "a"), (2, "b")]
    )
    assert table.superseded() == [table.loads()[0].folder]
    with pytest.raises(InvalidInputError, match="no version"):
        table.read("sunday")


@pytest.mark.parametrize("write", ["append", "replace", "upsert"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, table, rows, write
):
    table.append(rows((1, "old")))
    failing_df = spark.range(0, 3, 1, 3).selectExpr(
        "id", "IF(id = 2, raise_error('disk full'), 'new') AS name"
    )
    with pytest.raises(PySparkException, match="disk full"):
        getattr(table, write)(failing_df, "tuesday")
    assert collect_sorted_tuples(table.read()) == [(1, "old")]
    getattr(table, write)(rows((1, "new")), "tuesday")
    assert (1, "new") in collect_sorted_tuples(table.read())


def test_files_without_a_success_marker_are_ignored(spark, table, rows):
    table.append(rows((1, "whole")))
    interrupted_table = Table(spark, table.path)
    interrupted_table.append(rows((2, "half")), "tuesday")
    Path(interrupted_table.loads()[-1].folder, "_SUCCESS").unlink()
    assert not table.has("tuesday")
    Table(spark, table.path).append(rows((2, "again")), "tuesday")
    assert collect_sorted_tuples(table.read()) == [(1, "whole"), (2, "again")]


def test_invalid_input_is_rejected_before_writing(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path / "table"), StructType.fromDDL(COLUMNS), not_null=["id"]
    )
    for invalid_df, expected_error in [
        (rows((None, "a")), "id must not be null"),
        (rows((1, "a")).drop("name"), "missing column name"),
        (
            rows((1, "a")).selectExpr("string(id) AS id", "name"),
            "id is string, not bigint",
        ),
    ]:
        with pytest.raises(InvalidInputError, match=expected_error):
            table.append(invalid_df)
    with pytest.raises(ValueError, match="load id"):
        table.append(rows((1, "a")), "../elsewhere")
    with pytest.raises(ValueError, match="needs a key"):
        table.upsert(rows((1, "a")))
    assert not list(tmp_path.iterdir())


def test_merges_apply_in_order_with_a_single_join(table, rows):
    table.append(rows((1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "keyless")))
    table.upsert(rows((1, "A"), (4, "d")))
    table.replace_keys(rows((2, None), (4, None)), rows((4, "D"), (4, "D")))
    table.append(rows((1, "later")))
    table.upsert(rows((3, None)))
    assert collect_sorted_tuples(table.read()) == [
        (None, "keyless"),
        (1, "A"),
        (1, "later"),
        (3, None),
        (4, "D"),
        (4, "D"),
    ]
    assert physical_plan(table.read()).count("LeftAnti") == 1


def test_merges_are_compacted_and_remain_idempotent(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_LOADS", 2)
    for name in "abca":
        table.upsert(rows((1, name), (ord(name), name)), name)
    assert collect_sorted_tuples(table.read()) == [
        (1, "c"),
        (97, "a"),
        (98, "b"),
        (99, "c"),
    ]
    assert "Join" not in physical_plan(table.read())


@pytest.mark.parametrize(
    "writes", [["append"], ["upsert", "append", "delete"]], ids=["appends", "merges"]
)
def test_small_loads_are_compacted_without_rewriting_large_load(
    spark, table, rows, monkeypatch, writes
):
    monkeypatch.setattr(tables, "MAX_LIVE_LOADS", 3)
    table.append(
        spark.range(20_000).selectExpr(
            "id", "IF(id < 4, 'old', md5(string(id))) AS name"
        )
    )
    [large_load], expected = table.live_loads(), [(key, "old") for key in range(4)]
    for i in range(9):
        operation, row = writes[i % len(writes)], (i % 4, str(i))
        if operation == "delete":
            table.replace_keys(rows(row), rows())
        else:
            getattr(table, operation)(rows(row))
        expected = [
            existing
            for existing in expected
            if operation == "append" or existing[0] != row[0]
        ] + [row] * (operation != "delete")
        assert table.live_loads()[0] == large_load
        assert len(table.live_loads()) <= max(3, 1 + (i + 1).bit_length())
    assert collect_sorted_tuples(
        read_table(spark, table.path).filter("id < 4")
    ) == sorted(expected)


def test_table_readers_see_current_rows_and_plain_parquet_reads_fail(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path / "my table"), key=["id"])
    table.replace(rows((1, "replaced")))
    table.replace(rows((1, "a"), (2, "b"), (3, "c"), (None, "keyless")))
    table.upsert(rows((1, "A")))
    table.replace_keys(rows((2, None)), rows())
    table.publish("published")
    for df in (read_table(spark, table.path), spark.newSession().table("published")):
        assert collect_sorted_tuples(df) == [(None, "keyless"), (1, "A"), (3, "c")]
    for reader in (
        spark.read,
        spark.read.schema(COLUMNS),
        spark.read.option("recursiveFileLookup", True),
    ):
        with pytest.raises(Exception, match="NOT-PLAIN-PARQUET"):
            reader.parquet(table.path).collect()


@pytest.mark.parametrize("write", ["append", "upsert"])
def test_externally_written_parquet_is_readable_and_writable_as_table(
    spark, table, rows, write
):
    rows((1, "theirs"), (1, "theirs")).write.parquet(table.path)
    assert table.exists()
    assert collect_sorted_tuples(table.read()) == [(1, "theirs")] * 2
    getattr(table, write)(rows((2, "ours")))
    assert collect_sorted_tuples(read_table(spark, table.path)) == [
        (1, "theirs"),
        (1, "theirs"),
        (2, "ours"),
    ]


def test_externally_written_parquet_with_mismatched_schema_is_rejected(
    spark, table, rows
):
    spark.range(1).write.parquet(table.path)
    with pytest.raises(InvalidInputError, match="missing column name"):
        table.append(rows((2, "ours")))


def test_read_table_accepts_name_or_path_and_normalizes_export_column_names(
    spark, tmp_path
):
    export_df = create_small_dataframe(
        spark, [("ada", "2024")], "user string, createTimeISO string"
    )
    export_df.createOrReplaceTempView("export")
    export_df.write.parquet(str(tmp_path / "export"))
    for source in ("export", str(tmp_path / "export")):
        assert collect_sorted_tuples(
            read_table(spark, source), "user_name", "create_time_iso"
        ) == [("ada", "2024")]
        with pytest.raises(InvalidInputError, match="missing column id, lang"):
            read_table(spark, source, ["id", "user_name", "lang"])


def test_oversized_config_table_is_rejected_instead_of_truncated(spark, monkeypatch):
    monkeypatch.setattr(inputs, "MAX_SETTINGS_ROWS", 3)
    assert len(collect_config_table(spark.range(3), "prompts")) == 3
    with pytest.raises(InvalidInputError, match="more than 3 rows"):
        collect_config_table(spark.range(4), "prompts")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        file.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")
        for file in files
    )


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    files = [Path(file.removeprefix("file://")) for file in first_df.inputFiles()]
    assert collect_sorted_tuples(
        checkpointer.advance(first_df.selectExpr("id + 1 AS id"))
    ) == [(1,), (2,), (3,)]
    assert not any(file.exists() for file in files)


def test_shared_checkpoint_dir_is_required_outside_local_mode(spark, monkeypatch):
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    unconfigured_session.conf.unset("spark.checkpoint.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(create_scratch_folder(unconfigured_session)).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ReelgaugeError, match="spark.checkpoint.dir"):
        create_scratch_folder(unconfigured_session)


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "77", "made.up": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "77"
    assert spark.conf.get("made.up", None) is None


def test_concurrent_steps_complete_even_if_one_fails(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
