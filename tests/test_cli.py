"""End-to-end tests for the CLI commands."""

import json
import shlex
import shutil

import pytest

from reelgauge.cli import main
from reelgauge.streaming.tables import LiveTables
from tests.building import write_tables, write_tree
from tests.comparing import collect_sorted_tuples


def run(command: str) -> int:
    return main(shlex.split(command))


def test_pipeline_loads_videos_into_queryable_star_schema(spark, warehouse, tmp_path):
    media_args = f"--media {write_tree(tmp_path / 'media', 'in/a/1.mp4', 'in/b/2.mp4')} --prefix in"
    write_tables(
        tmp_path,
        {
            "video_metadata": [
                {"id": video_id, "lang": "en", "video_plays": 5} for video_id in "12"
            ]
        },
    )
    record = {
        "record_id": 1,
        "fetched_at": "2024-02-01T00:00:00Z",
        "payload": '{"id": 2, "lang": "he"}',
    }
    (tmp_path / "feed.json").write_text(json.dumps(record))
    scorer_args = "--scorer tests.scorers:FolderScorer --pause 0"
    warehouse_args = f"--warehouse {warehouse.root}"
    metadata_args = f"--metadata {tmp_path}/video_metadata.parquet"

    assert (
        run(
            f"nightly {media_args} {scorer_args} {warehouse_args} {metadata_args} --run-at 2024-01-30T22:30Z --zone UTC"
        )
        == 0
    )
    assert collect_sorted_tuples(
        warehouse.fact.read(), "video_id", "string(analysis_date)"
    ) == [(2, "2024-01-30")]
    assert run(f"backfill {media_args} {scorer_args} {warehouse_args}") == 0
    assert (
        run(f"load-feed --feed {tmp_path}/feed.json {warehouse_args} {metadata_args}")
        == 0
    )
    assert run(f"rebuild {warehouse_args}") == 0
    assert run(f"recover {warehouse_args}") == 0
    statement = (
        "SELECT video_id, lang FROM fact_video_analytics JOIN dim_lang USING (lang_id)"
    )
    assert (
        run(f"sql --statement '{statement}' {warehouse_args} --out {tmp_path}/answer")
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [
        (1, "en"),
        (2, "he"),
    ]


@pytest.mark.parametrize(
    "path, complaint",
    [("1.mp4", "no batch folder"), ("a/notes.txt", "no video in batch a")],
)
def test_nightly_fails_when_no_videos_to_score(
    warehouse, tiny, tmp_path, caplog, path, complaint
):
    input_args = f"--media {write_tree(tmp_path / 'media', path)} --metadata {tiny}/video_metadata.parquet"
    assert (
        run(
            f"nightly {input_args} --generate-content https://model.invalid --warehouse {warehouse.root}"
        )
        == 1
    )
    assert complaint in caplog.text


def test_report_train_and_predict_run_on_loaded_results(
    spark, warehouse, tiny, tmp_path, capsys
):
    common_args = (
        f"--warehouse {warehouse.root} --metadata {tiny}/video_metadata.parquet"
    )
    assert run(f"load-results --results {tiny}/ai_results.parquet {common_args}") == 0
    assert run(f"report --warehouse {warehouse.root} --out {tmp_path}/report") == 0
    assert run(f"train {common_args} --models {tmp_path}/models --held-out 2024") == 0
    assert run(f"predict {common_args} --models {tmp_path}/models") == 0
    assert run(f"query --name list_batches --data {tiny}") == 0
    stdout = capsys.readouterr().out
    for column in (
        "peak_duration",
        "log_plays_rmse",
        "high_share_rate_probability",
        "batch_rank",
    ):
        assert column in stdout


def test_stream_command_processes_available_data_and_exits(spark, tiny, tmp_path):
    (tmp_path / "calls").mkdir()
    shutil.copy(f"{tiny}/model_responses.parquet", tmp_path / "calls")
    assert (
        run(
            f"stream-health --calls {tmp_path}/calls --out {tmp_path}/live --checkpoint {tmp_path}/progress"
        )
        == 0
    )
    n_calls = (
        spark.read.parquet(f"{tmp_path}/calls")
        .select("path", "attempt")
        .distinct()
        .count()
    )
    assert collect_sorted_tuples(
        LiveTables(spark, f"{tmp_path}/live").call_health.read(), "sum(n_calls)"
    ) == [(n_calls,)]
