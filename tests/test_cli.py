"""Test the CLI and the end-to-end workflow documented in the README."""

import json
import pkgutil
import tomllib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.support import history, write_rows
from wearline.__main__ import build_parser, discover_commands, main
from wearline.plans import accuracy, experiments
from wearline.schema import CHANNEL_COLUMNS
from wearline.streaming.telemetry import read_latest


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in discover_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: wearline {name}" in capsys.readouterr().out
    assert {
        "fleet-triage",
        "retrain",
        "stream-fleet-triage",
        "import-deliveries",
    } < set(parser.format_help().split())


def test_console_script_resolves_to_main():
    project = tomllib.loads((Path(__file__).parents[1] / "pyproject.toml").read_text())[
        "project"
    ]
    assert pkgutil.resolve_name(project["scripts"]["wearline"]) is main


def test_parses_job_options_and_applies_defaults():
    parse = build_parser().parse_args
    command = "retrain --storage-dir s --datasets FD001 FD002 --epochs 3 --run-time 2025-03-31T04:00+02:00"
    options = parse(command.split())
    assert (options.datasets, options.epochs, options.patience) == (
        ["FD001", "FD002"],
        3,
        25,
    )
    assert options.run_time == datetime(2025, 3, 31, 2)

    default_run_time = parse(["retrain", "--storage-dir", "s"]).run_time
    assert datetime.now(UTC) - default_run_time.replace(tzinfo=UTC) < timedelta(
        minutes=1
    )


def test_batch_job_saves_or_prints_result(spark, tmp_path, awkward_dir, capsys):
    command = [
        "fleet-risk-report",
        "--data-dir",
        awkward_dir,
        "--output-dir",
        str(tmp_path),
        "--threshold",
        "1e6",
    ]
    main([*command, "--save-result", f"{tmp_path}/result"])
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert saved_df.filter(col("fleet_high_risk") == col("fleet_engines")).count() == 12
    main(command)
    assert "risk_band" in capsys.readouterr().out


def test_missing_model_directory_raises(spark, awkward_dir):
    with pytest.raises(AnalysisException, match="mistyped/models"):
        main(
            [
                "fleet-scoring",
                "--data-dir",
                awkward_dir,
                "--model-dir",
                f"{awkward_dir}/mistyped",
            ]
        )


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path):
    write_rows(
        tmp_path / "inbox" / "rows.parquet",
        "telemetry",
        history("FD001", "test", 1, range(9)),
    )
    main(
        [
            "stream-latest-readings",
            "--source-dir",
            f"{tmp_path}/inbox",
            "--output-dir",
            str(tmp_path),
            "--count",
            "4",
        ]
    )
    assert read_latest(spark, str(tmp_path)).count() == 4


def write_lines(path, rows):
    columns = ("unit_nr", "time_in_cycles", *CHANNEL_COLUMNS)
    path.write_text(
        "".join(" ".join(str(row[name]) for name in columns) + "  \n" for row in rows)
    )


def test_end_to_end_pipeline_flags_degraded_engine_from_raw_text(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    data_dir = tmp_path / "data"
    raw_dir.mkdir()
    run_to_failure = [
        row
        for unit in range(1, 7)
        for row in history("FD001", "train", unit, range(200))
    ]
    in_service = history("FD001", "test", 1, range(60), 120) + history(
        "FD001", "test", 2, range(90), 7
    )
    write_lines(raw_dir / "train_FD001.txt", run_to_failure)
    write_lines(raw_dir / "test_FD001.txt", in_service)
    (raw_dir / "RUL_FD001.txt").write_text("120 \n7 \n")
    # Synthetic maintenance manual for this test.
    (raw_dir / "corpus.json").write_text(
        json.dumps([{"id": "GEN-1", "title": "Turbofan maintenance"}, {"id": "OTHER"}])
    )

    io_args = f"--data-dir {data_dir} --output-dir {data_dir}"
    for command in (
        f"import-deliveries --input-dir {raw_dir} --output-dir {data_dir}",
        f"import-corpus --corpus-dir {raw_dir}/corpus.json --output-dir {data_dir}",
        f"train-rul-model {io_args} --epochs 10",
        f"batch-inference {io_args} --model-dir {data_dir}",
        f"summarize-prediction-files --predictions-dir {data_dir}/predictions --output-dir {data_dir}",
        f"import-predictions --predictions-dir {data_dir}/predictions --output-dir {data_dir}",
        f"fleet-triage {io_args} --model-dir {data_dir}",
    ):
        main(command.split())

    healthy, degraded = (
        spark.read.parquet(f"{data_dir}/decisions").orderBy("unit_nr").collect()
    )
    assert healthy.decision.startswith("Engine 1 (FD001) is healthy.")
    assert (degraded.unit_nr, degraded.priority, degraded.manual_ids) == (
        2,
        "HIGH",
        ["GEN-1"],
    )
    summary = spark.read.csv(
        f"{data_dir}/summary", header=True, inferSchema=True
    ).first()
    bands = accuracy.error_quantile_bands(spark, str(data_dir)).collect()
    assert summary.windows == 5 + 35 == sum(row.windows for row in bands)
    best_run = experiments.best_run_per_dataset(
        spark, f"{data_dir}/experiments"
    ).first()
    assert abs(best_run.test_mae - summary.window_mae) < 1e-3
