"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from millrace import cli
from millrace.sources.saved_table import read_table
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows,
    make_log_rows,
    collect_rows,
    sample_data_path,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_command(command_line):
        return cli.main(command_line.split()), capsys.readouterr().out

    return run_command


def run_in_new_process(command_line):
    """Run the CLI in a subprocess, since state must be readable by an application that has never run a stream."""
    env = {
        **os.environ,
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
    }
    command = [sys.executable, "-m", "millrace", *command_line.split()]
    return subprocess.check_output(
        command, cwd=Path(cli.__file__).parents[1], env=env, text=True, timeout=180
    )


def test_list_prints_queries(run):
    exit_code, output = run("list")
    assert exit_code == 0 and "heat_waves: Each station's runs" in output


def test_query_saves_result_and_rejects_unknown_name(spark, run, odd_dir, tmp_path):
    assert (
        run(f"query --name heat_waves --data {odd_dir} --save {tmp_path}/waves")[0] == 0
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/waves"), odd_dir, "heat_waves")
    assert run(f"query --name unknown --data {odd_dir}")[0] == cli.EXIT_FAILED


def test_click_counts_are_queryable_only_after_stream_runs(run, tmp_path):
    add_parquet_file(tmp_path / "clicks", make_log_rows([("ann", "click")] * 17))
    checkpoint_arg = f"--checkpoint {tmp_path}/checkpoint"
    assert run(f"count {checkpoint_arg}")[0] == cli.EXIT_NOT_READY
    assert run(f"dashboard {checkpoint_arg}")[0] == cli.EXIT_NOT_READY
    assert (
        run(f"watch {checkpoint_arg} --seconds 0.1 --refreshes 2")[1].count("not_ready")
        == 2
    )
    path_args = (
        f"--source {tmp_path}/clicks --output {tmp_path}/counts {checkpoint_arg}"
    )
    assert (
        run(
            f"stream click-counter {path_args} --source-option maxFilesPerTrigger=1 --catch-up"
        )[0]
        == 0
    )
    exit_code, output = run(f"count {checkpoint_arg} --user ann")
    assert exit_code == 0 and "|17" in output
    for command in ("dashboard", "watch --refreshes 1"):
        assert run(f"{command} {checkpoint_arg}")[1].count("|17") == 2
    assert "|17" in run_in_new_process(f"count {checkpoint_arg}")


def test_cleans_messages_and_redrives_dead_letters(spark, run, odd_dir, tmp_path):
    path_args = f"--source {odd_dir}/text_input.parquet --output {tmp_path}/text"
    assert run(f"batch clean-messages {path_args}")[0] == 0
    assert run(f"batch redrive-messages {path_args} --max-length 200")[0] == 0
    assert run(f"table --path {tmp_path}/text --save {tmp_path}/copy")[0] == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/copy"), odd_dir, "redrive_dead_letters"
    )


def test_restores_station_state_from_snapshot(spark, run, odd_dir, tmp_path):
    lines_path = f"{odd_dir}/weather_lines.parquet"
    assert (
        run(
            f"batch snapshot-stations --source {lines_path} --output {tmp_path}/log --number 1"
        )[0]
        == 0
    )
    path_args = f"--source {tmp_path}/log --output {tmp_path}/state --quarantine {tmp_path}/quarantine"
    assert run(f"batch restore-stations {path_args}")[0] == 0
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/state").drop("last_seq"),
        odd_dir,
        "station_averages",
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("shard-log --output", "text_input"),
        ("quarantine-lines --output", "weather_lines"),
        ("load-days --output", "weather_lines"),
        ("export-readings --batch-id 0 --output", "weather_lines"),
        ("decode-json --station-state --save", "average_updates"),
        ("summarize-users --batch-id 0 --output", "click_log"),
    ],
)
def test_batch_jobs_write_output(spark, run, odd_dir, tmp_path, job, table):
    assert (
        run(f"batch {job} {tmp_path}/output --source {odd_dir}/{table}.parquet")[0] == 0
    )
    assert spark.read.parquet(f"{tmp_path}/output").count() > 0


@pytest.mark.parametrize(
    ("model", "table"),
    [
        ("climate-groups", "weather_lines"),
        ("daily-highs --cutoff 2025-06-30", "weather_lines"),
        ("user-returns --cutoff 2025-06-30", "click_log"),
        ("suspect-messages --cutoff 2025-06-23", "text_input"),
        ("automated-users", "click_log"),
    ],
)
def test_saved_model_reproduces_results_without_retraining(
    spark, run, tmp_path, model, table
):
    command = f"model {model} --source {sample_data_path('sf0.001')}/{table}.parquet --model {tmp_path}/model"
    assert (
        run(f"{command} --train --save {tmp_path}/first")[0]
        == run(f"{command} --save {tmp_path}/second")[0]
        == 0
    )
    first_run_rows = collect_rows(spark.read.parquet(f"{tmp_path}/first"))
    assert first_run_rows
    assert_rows(spark.read.parquet(f"{tmp_path}/second"), first_run_rows)
