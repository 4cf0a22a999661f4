"""Tests for cleaning, labelling, splitting and storing telemetry."""

import math
import random
from collections import Counter

import pytest

from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    history,
    make_reading,
    run_sql,
    write_tables,
)
from wearline.operators.histories import assign_roles, clean_telemetry
from wearline.plans import sql, telemetry
from wearline.plans.telemetry import read_processed
from wearline.schema import CHANNEL_COLUMNS, TELEMETRY_SCHEMA, MissingColumnsError


def test_missing_columns_are_reported_in_sorted_order(spark):
    with pytest.raises(MissingColumnsError, match="sensor_10, sensor_2, unit_nr"):
        clean_telemetry(
            spark.createDataFrame([], TELEMETRY_SCHEMA).drop(
                "unit_nr", "sensor_2", "sensor_10"
            )
        )


def test_incomplete_rows_are_quarantined_with_offending_columns(spark, tmp_path):
    rows = [
        make_reading("D", "test", 1, 1),
        make_reading("D", "test", 1, 1, sensor_2=math.nan, sensor_9=None),
        make_reading("D", "test", None, 1),
    ]
    valid_rows = telemetry.clean_readings(
        spark, write_tables(tmp_path, telemetry=rows), str(tmp_path)
    ).collect()
    assert [row.reading_id for row in valid_rows] == [rows[0]["reading_id"]]
    quarantined_rows = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted(row.offending_columns for row in quarantined_rows) == [
        ["sensor_2", "sensor_9"],
        ["unit_nr"],
    ]


def test_engine_history_returns_only_requested_engines(spark, awkward_dir):
    readings = telemetry.engine_history(
        spark, awkward_dir, "fd001", [7, 9, 12345]
    ).collect()
    assert [(row.unit_nr, row.time_in_cycles) for row in readings] == [
        (unit, n + 1) for unit in (7, 9) for n in range(unit)
    ]


def test_dataset_profile_logs_sample_rows_and_operating_conditions(
    spark, tmp_path, caplog
):
    telemetry.dataset_profile(
        spark, write_tables(tmp_path, telemetry=history("FD001", "test", 1, range(30)))
    )
    assert (
        caplog.text.count("First rows: "),
        caplog.text.count("Operating conditions: "),
    ) == (3, 10)


def test_approx_distinct_counts_are_within_five_percent(spark, sample_dir):
    statement = """SELECT dataset, split, count(*), count(DISTINCT (op_setting_1, op_setting_2, op_setting_3)),
                          count(DISTINCT unit_nr)
                   FROM telemetry WHERE isfinite(op_setting_1 + op_setting_2 + op_setting_3)
                   GROUP BY ALL ORDER BY ALL"""
    estimates = sorted(
        telemetry.approx_operating_conditions(spark, sample_dir).collect()
    )
    for estimate, exact in zip(
        estimates, run_sql(sample_dir, statement).fetchall(), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_holds_out_twenty_percent_of_train_engines(spark):
    engine_rows = [
        (str(size), "train", unit)
        for size in (1, 2, 5, 6, 15, 1000)
        for unit in range(size)
    ]
    engines = spark.createDataFrame(
        engine_rows, "dataset string, split string, unit_nr bigint"
    )

    def get_val_engines(df, **options):
        roles = assign_roles(df, **options).collect()
        return sorted((row.dataset, row.unit_nr) for row in roles if row.role == "val")

    val_engines = get_val_engines(engines)
    assert Counter(dataset for dataset, _ in val_engines) == {
        "2": 1,
        "5": 1,
        "6": 2,
        "15": 3,
        "1000": 200,
    }
    assert (
        70 < sum(unit < 500 for dataset, unit in val_engines if dataset == "1000") < 130
    )
    assert (
        val_engines
        == get_val_engines(engines.repartition(3))
        != get_val_engines(engines, seed=7)
    )


def test_holdout_split_writes_readings_by_role(spark, tmp_path, awkward_dir):
    roles = telemetry.engine_holdout_split(spark, awkward_dir, str(tmp_path)).collect()
    written_counts = (
        spark.read.parquet(f"{tmp_path}/readings")
        .groupBy("dataset", "split", "unit_nr", "role")
        .count()
    )
    assert_same_rows(written_counts.collect(), roles)
    assert {(row.split, row.role) for row in roles} == {
        ("train", "train"),
        ("train", "val"),
        ("test", "test"),
    }


def test_overwriting_processed_partition_preserves_other_partitions(spark, tmp_path):
    initial_dir = write_tables(
        tmp_path / "a",
        telemetry=history("FD001", "train", 1, range(3))
        + history("FD002", "train", 1, range(4)),
    )
    updated_dir = write_tables(
        tmp_path / "b", telemetry=history("FD002", "train", 1, range(9))
    )
    telemetry.processed_csv_reload(spark, initial_dir, str(tmp_path))
    reloaded = telemetry.processed_csv_reload(spark, updated_dir, str(tmp_path))
    assert Counter(row.dataset for row in reloaded.collect()) == {
        "FD001": 3,
        "FD002": 9,
    }

    path = f"{tmp_path}/processed"
    assert {row.split for row in reloaded.collect()} == {"train"}
    assert read_processed(spark, path, [("FD001", "train")]).count() == 3
    header = next(tmp_path.glob("processed/**/*.csv")).read_text().splitlines()[0]
    assert header.split(",") == [
        "unit_nr",
        "time_in_cycles",
        *CHANNEL_COLUMNS,
        "RUL",
        "RUL_capped",
    ]
    with pytest.raises(FileNotFoundError, match="FD001/val"):
        read_processed(spark, path, [("FD001", "val")])


def test_rejects_processed_partition_missing_required_columns(spark, tmp_path):
    partition_dir = tmp_path / "dataset=FD001" / "split=train"
    partition_dir.mkdir(parents=True)
    (partition_dir / "rows.csv").write_text(
        ",".join(["unit_nr", *CHANNEL_COLUMNS, "RUL"]) + "\n"
    )
    with pytest.raises(MissingColumnsError, match="RUL_capped, time_in_cycles"):
        read_processed(spark, str(tmp_path))


def test_incremental_labels_match_full_recompute_for_out_of_order_batches(
    spark, tmp_path
):
    tables = awkward_tables.build_edge_case_tables()
    random.Random(1).shuffle(tables["telemetry"])
    batches = [tables["telemetry"][start::3] for start in (0, 1, 0, 2)]
    seen_rows = []
    for batch_id, batch in enumerate(batches):
        batch_dir = write_tables(
            tmp_path / f"batch{batch_id}",
            telemetry=batch,
            rul_sidecar=tables["rul_sidecar"],
        )
        labelled = telemetry.update_labels(spark, batch_dir, str(tmp_path))
        seen_rows += batch
        cumulative_dir = write_tables(
            tmp_path / str(batch_id),
            telemetry=seen_rows,
            rul_sidecar=tables["rul_sidecar"],
        )
        assert_matches_sql(
            labelled.drop("reading_id"),
            cumulative_dir,
            sql.load_statement("processed_csv_reload"),
        )
    assert (tmp_path / "labelled/version=2/_SUCCESS").exists()
    assert not list(
        tmp_path.glob("labelled/version=2/**/*.parquet")
    ), "the replayed batch changed nothing"
