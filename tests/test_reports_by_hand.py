"""Test profiles, statistics and monitors against hand-computed results on a small dataset."""

import math
from datetime import timedelta

import pytest

from tests.support import (
    START,
    assert_same_rows,
    make_linear_checkpoint,
    make_reading,
    write_tables,
)
from wearline.plans import (
    accuracy,
    deliveries,
    fleet,
    inference,
    monitoring,
    regimes,
    telemetry,
    windows,
)

FIRST_SENSOR_FILTER = "sensor_no = 1"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Engine 1 ran to failure and engine 2 is in service. The model sums sensor_1 / 2 over a three-reading window."""
    rows = [
        make_reading(
            "FD001", "train", 1, cycle, 0.0, sensor_1=value, op_setting_1=value
        )
        for cycle, value in ((1, 0.0), (2, 4.0))
    ]
    rows += [
        make_reading("FD001", "test", 2, cycle, 0.0, sensor_1=value)
        for cycle, value in ((1, 4.0), (5, 32.0))
    ]
    rows.append(
        make_reading(
            "FD001",
            "test",
            3,
            1,
            0.0,
            sensor_1=math.nan,
            sensor_2=None,
            sensor_3=-math.inf,
        )
    )
    model = make_linear_checkpoint(context_length=3) | {"sensor_stds": [[2.0] * 21]}
    invalid_model = make_linear_checkpoint("20250201_020000") | {
        "n_regimes": 0,
        "bias": math.nan,
    }

    lines = [("RUL_FD001.txt", text) for text in ("7 ", "", "x", "9")]
    lines += [
        ("test_FD001.txt", text)
        for text in ("1 1" + " 0" * 24, "2 1" + " 0" * 24, "1 2")
    ]
    predictions = [(1, 10.5, 10.0), (2, -1.0, 2.0), (2, 4.0, 2.0), (3, math.inf, 1.0)]
    attempts = [(0, "succeeded", 3), (299, None, 1), (300, "failed", 0)]
    attempt = {
        "resource_type": "run_job",
        "job_name": "nightly",
        "metric_type": "completed_task_attempt_count",
    }
    points = [
        {
            **attempt,
            "point_id": second,
            "ts": START + timedelta(seconds=second),
            "status": status,
            "point_value": count,
        }
        for second, status, count in attempts
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        telemetry=[*rows, rows[2]],
        rul_sidecar=[{"dataset": "FD001", "unit_nr": 2, "rul": 1}],
        checkpoints=[model, invalid_model],
        manuals=[
            {"entry_no": 1, "id": "HOT", "title": "Core temperature"},
            {"entry_no": 2, "id": "FAN"},
        ],
        raw_lines=[
            dict(drop_id=1, file_name=name, line_no=n, line_text=text)
            for n, (name, text) in enumerate(lines)
        ],
        predictions=[
            dict(
                row_no=n,
                dataset="D",
                unit_number=1,
                cycle=cycle,
                predicted_rul=predicted,
                actual_rul=actual,
            )
            for n, (cycle, predicted, actual) in enumerate(predictions)
        ],
        monitor_points=points * 2,
    )


def test_sidecar_positions_skip_blank_lines_but_count_malformed_lines(spark, data_dir):
    sidecars = deliveries.parse_rul_sidecars(spark, data_dir).drop("drop_id", "dataset")
    assert_same_rows(sidecars.collect(), [(1, 0, 7), (2, 2, None), (3, 3, 9)])
    audit = deliveries.raw_drop_audit(spark, data_dir)
    assert_same_rows(audit.collect(), [(1, "FD001", ["train"], 2, 1, 2, 1, 1, False)])


def test_profiles_count_raw_input_rows(spark, data_dir):
    profile = telemetry.null_profile(spark, data_dir).filter(
        "null_count + nan_count + infinite_count > 0"
    )
    expected = [
        ("sensor_1", 4, 0, 1, 0, 0.25),
        ("sensor_2", 4, 1, 0, 0, 0.25),
        ("sensor_3", 4, 0, 0, 1, 0.0),
    ]
    assert_same_rows(profile.drop("dataset", "split").collect(), expected)
    assert_same_rows(
        telemetry.list_engines(spark, data_dir).drop("dataset").collect(),
        [
            ("train", 1, 1, 2, 1, 2, 0),
            ("test", 2, 1, 2, 1, 5, 3),
            ("test", 3, 2, 0, None, None, None),
        ],
    )


def test_skips_newer_invalid_checkpoint(spark, data_dir):
    faulty_fields = [
        row.faulty_fields
        for row in sorted(inference.checkpoint_validation(spark, data_dir).collect())
    ]
    assert faulty_fields == [
        [],
        ["bias", "n_regimes", "regime_centers", "sensor_means", "sensor_stds"],
    ]
    assert inference.current_checkpoints(spark, data_dir).first()[2:] == (
        "20250101_020000",
        3,
        1,
        None,
        None,
        2,
        1,
    )


def test_setting_stats_and_refined_regimes(spark, data_dir):
    statistics = sorted(regimes.setting_stats(spark, data_dir).collect())
    assert [row[2:] for row in statistics] == [(2, 2, 2), (2, 0, 1), (2, 0, 1)]
    assert tuple(regimes.refine_operating_regimes(spark, data_dir).first()) == (
        "FD001",
        0,
        [1, 0, 0],
        4,
        1,
    )


def test_normalizes_readings_and_pads_short_window(spark, data_dir):
    features = [
        row.features
        for row in sorted(regimes.normalize_readings(spark, data_dir).collect())
    ]
    assert [values[:4] for values in features] == [
        [0, 0, 0, 2],
        [0, 0, 0, 16],
        [0, 0, 0, 0],
        [4, 0, 0, 2],
    ]
    (window,) = windows.latest_padded_windows(spark, data_dir).collect()
    assert window[2:] == (1, 0, [1, 1, 5], [features[0], *features[:2]])


def test_fleet_reports_for_predicted_rul_of_twenty(spark, data_dir):
    kpis = sorted(fleet.fleet_kpis_by_threshold(spark, data_dir, [20, 25]).collect())
    assert [row[1:] for row in kpis] == [
        (20, 1, 20, 0, 0, 0, 1, 0, 0, 0),
        (25, 1, 20, 1, 0, 1, 0, 0, 1, 0),
    ]
    (match,) = fleet.triage_manual_matches(spark, data_dir).collect()
    assert (match.id, match.relevance_score) == ("HOT", pytest.approx(1))
    assert fleet.proposed_work_orders(spark, data_dir).first().description == (
        "PROPOSED WORK ORDER — FD001 engine 2. Predicted RUL: 20.0 cycles. Suspected condition: Suspected "
        "core-temperature or turbine-efficiency degradation. Evidence: sensor_1 (anomaly score 1.00), "
        "sensor_2 (anomaly score 0.00), sensor_3 (anomaly score 0.00).."
    )


def test_prediction_error_metrics(spark, data_dir):
    errors = 5.5 / 3, math.sqrt(13.25 / 3)
    expected_bins = [
        ("D", *bin_start, 1, 10.5, *errors)
        for bin_start in ((0.0, -5.0), (0.0, 0.0), (10.0, 10.0))
    ]
    assert_same_rows(
        accuracy.prediction_plot_data(spark, data_dir).collect(), expected_bins
    )
    engine_metrics = accuracy.engine_error_metrics(spark, data_dir)
    assert_same_rows(
        engine_metrics.collect(),
        [("D", 1, 3, -0.5 / 3, *errors, 4.125 / 3, 2, 4.0, 2.0)],
    )


def test_time_bucket_end_is_exclusive(spark, data_dir):
    next_bucket = START + timedelta(minutes=5)
    counts = monitoring.monitor_execution_counts(spark, data_dir)
    assert_same_rows(
        counts.collect(),
        [(START, "succeeded", 3), (START, "unknown", 1), (next_bucket, "failed", 0)],
    )
    rates = monitoring.monitor_success_rate(spark, data_dir)
    assert_same_rows(rates.collect(), [(START, 4, 3, 75.0), (next_bucket, 0, 0, None)])
