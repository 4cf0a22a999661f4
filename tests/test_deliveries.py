"""Test ingestion of raw text deliveries into processed tables."""

import math
from collections import defaultdict

import pytest

from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    session_settings,
)
from wearline.plans import sql
from wearline.plans.deliveries import (
    import_deliveries,
    preprocess_deliveries,
    read_deliveries,
    score_raw_drops,
)
from wearline.plans.telemetry import read_labels, update_labels
from wearline.schema import CHANNEL_COLUMNS


@pytest.fixture
def delivered(tmp_path):
    input_dir = tmp_path / "site a+b"
    for line in awkward_tables.build_edge_case_tables()["raw_lines"]:
        path = input_dir / str(line["drop_id"]) / line["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("ab") as file:
            file.write((line["line_text"] or "").encode() + b"\n")
    return str(input_dir)


def test_line_numbers_are_preserved_across_input_splits_and_part_files(spark, tmp_path):
    (tmp_path / "7" / "parts.txt").mkdir(parents=True)
    (tmp_path / "7" / "whole.txt").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    (tmp_path / "7" / "parts.txt" / "part-1").write_text("1\n2\n")
    (tmp_path / "7" / "parts.txt" / "part-2").write_text("3\n4")
    (tmp_path / "loose.txt").write_text("1")
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "stray.txt").write_text("in no delivery")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = (
            read_deliveries(spark, str(tmp_path))
            .select("drop_id", "file_name", "line_no", "line_text")
            .collect()
        )
    line_counts = {(7, "whole.txt"): 3000, (7, "parts.txt"): 4, (0, "loose.txt"): 1}
    expected = [
        (*key, line_no, str(line_no))
        for key, count in line_counts.items()
        for line_no in range(1, count + 1)
    ]
    assert_same_rows(lines, expected)


def test_preprocessing_labels_splits_and_quarantines(
    spark, tmp_path, delivered, awkward_dir, caplog
):
    first_run_rows = preprocess_deliveries(spark, delivered, str(tmp_path)).collect()
    processed_df = preprocess_deliveries(spark, delivered, str(tmp_path))
    assert_same_rows(processed_df.collect(), first_run_rows)
    assert_matches_sql(
        processed_df.drop("split"),
        awkward_dir,
        sql.load_statement("labelled_deliveries"),
    )

    units_by_split = defaultdict(set)
    for row in first_run_rows:
        units_by_split[row.source, row.split].add(row.unit_nr)
    val_units = units_by_split["train", "val"]
    train_units = units_by_split["train", "train"]
    assert set(units_by_split) == {
        ("train", "train"),
        ("train", "val"),
        ("test", "test"),
    }
    assert not val_units & train_units and len(val_units) == math.ceil(
        len(val_units | train_units) / 5
    )

    assert set(CHANNEL_COLUMNS) < set(
        spark.read.parquet(f"{tmp_path}/processed").columns
    )
    expected_rejects = run_sql(
        awkward_dir, sql.load_statement("parse_telemetry_text")
    ).filter("status <> 'ok'")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine")
        .select("file_name", "line_no", "reason")
        .collect(),
        expected_rejects.select(
            "source || '_' || dataset || '.txt', line_no, status"
        ).fetchall(),
    )
    assert "Processed rows" in caplog.text


def test_scoring_deliveries_writes_predictions_and_summary(
    spark, tmp_path, awkward_dir
):
    (summary,) = score_raw_drops(spark, awkward_dir, str(tmp_path)).collect()
    predictions_df = spark.read.csv(f"{tmp_path}/predictions", header=True)
    assert (
        predictions_df.count(),
        predictions_df.dropna().count(),
        summary.windows,
    ) == (4 + 2 + 5, 9, 9)
    assert (
        next(tmp_path.glob("summary/*.csv"))
        .read_text()
        .startswith("drop_id,dataset,windows,engines,window_mae")
    )


def test_corrected_delivery_replaces_stored_reading(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for value in ("1.0", "2.0"):
        (tmp_path / "raw" / "train_FD001.txt").write_text(
            "1 1" + f" {value}" * len(CHANNEL_COLUMNS)
        )
        import_deliveries(spark, f"{tmp_path}/raw", str(tmp_path))
        update_labels(spark, str(tmp_path), str(tmp_path))
    assert [
        row.channels for row in read_labels(spark, f"{tmp_path}/labelled").collect()
    ] == [[2.0] * len(CHANNEL_COLUMNS)]
