"""Test jobs on small inputs against manually calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import (
    START,
    assert_same_rows,
    make_linear_checkpoint,
    make_reading,
    write_tables,
)
from wearline.plans import (
    accuracy,
    experiments,
    fleet,
    inference,
    maintenance,
    monitoring,
    sql,
    windows,
)


def make_engine_readings(unit: int, **sensors: list[float]) -> list[dict]:
    """Build an engine's test-split readings from per-cycle sensor values. Unspecified channels default to 0."""
    cycles = [
        dict(zip(sensors, map(float, values))) for values in zip(*sensors.values())
    ]
    return [
        make_reading("FD001", "test", unit, cycle, 0.0, **values)
        for cycle, values in enumerate(cycles, start=1)
    ]


def test_sensor_shift_scores_for_short_histories(spark, tmp_path):
    histories = [[5], [0, 0, 4, 4], [0, 0, 0, 0, 5, 5, 10], [3] * 7 + [4, 5, 6, 7, 8]]
    rows = [
        row
        for unit, values in enumerate(histories)
        for row in make_engine_readings(unit, sensor_9=values)
    ]
    scores_df = fleet.sensor_shift_scores(spark, write_tables(tmp_path, telemetry=rows))
    assert_same_rows(
        scores_df.filter(col("sensor_no") == 9).drop("dataset", "sensor_no").collect(),
        [
            (0, 1, 1, 0.0, 0.0, 0.0, 9),
            (1, 4, 4, 0.0, 2.0, 1.0, 1),
            (2, 5, 5, 1.5, 5.0, 4.0, 1),
            (3, 5, 7, 3.0, 4.0, 5.0, 1),
        ],
    )


def test_root_cause_uses_first_matching_rule_and_breaks_ties_by_lowest_sensor_number(
    spark, tmp_path
):
    shifted_sensors = [
        (21, 12, 11),
        (20, 14, 9),
        (17, 13, 19),
        (15, 18, 19),
        (5, 6, 10, 11),
    ]
    step_signals = [
        {f"sensor_{sensor_no}": [0] * 5 + [2] * 5 for sensor_no in group}
        for group in shifted_sensors
    ]
    rows = [
        row
        for unit, sensors in enumerate(step_signals)
        for row in make_engine_readings(unit, **sensors)
    ]
    actual = sorted(
        fleet.root_cause_hypotheses(
            spark, write_tables(tmp_path, telemetry=rows)
        ).collect()
    )
    expected_categories = [
        "core-temperature",
        "compressor",
        "fuel-flow",
        "rotational-speed",
        "multivariate",
    ]
    assert [row.hypothesis.split()[1] for row in actual] == expected_categories
    assert actual[-1].top_sensors == ["sensor_5", "sensor_6", "sensor_10"]
    assert actual[0].evidence == ", ".join(
        f"sensor_{sensor_no} (anomaly score 2.00)" for sensor_no in (11, 12, 21)
    )


@pytest.fixture(scope="module")
def three_engines(tmp_path_factory):
    """Write tables for engines 1-3 with predicted RULs of 10, 30 and 200. An older model predicts 10 cycles more."""
    params = [
        (1, None, 5.0),
        (2, "fd001", None),
        (2, "FD001", 50.0),
        (9, None, None),
        (1, "FD002", 1.0),
        (1, "X", 1.0),
    ]
    calls = [
        dict(zip(("engine_id", "dataset", "rul_threshold"), values), tool="triage")
        for values in params
    ]
    return write_tables(
        tmp_path_factory.mktemp("three"),
        telemetry=make_engine_readings(1, sensor_1=[70, 10])
        + make_engine_readings(2, sensor_1=[30])
        + make_engine_readings(3, sensor_1=[0, 200]),
        checkpoints=[
            make_linear_checkpoint("20250101_000000", bias=10.0),
            make_linear_checkpoint("20250102_000000"),
        ],
        rul_sidecar=[
            {"dataset": "FD001", "unit_nr": unit, "rul": rul}
            for unit, rul in ((1, 23), (2, 40), (3, None))
        ],
        tool_calls=[{"call_id": call_id, **call} for call_id, call in enumerate(calls)],
        manuals=[
            {"entry_no": 1, "id": "HOT", "title": "turbine"},
            {"entry_no": 2, "id": "WET", "title": "fuel"},
        ],
    )


def test_triage_applies_threshold_and_reports_status_per_request(spark, three_engines):
    responses = sorted(fleet.triage_requests(spark, three_engines).collect())
    assert [
        (row.status, row.anomaly, row.risk_band, row.priority, row.available_engines)
        for row in responses
    ] == [
        ("ok", False, "critical", None, None),
        ("ok", False, "healthy", None, None),
        ("ok", True, "warning", "LOW", None),
        ("engine_not_found", None, None, None, [1, 2, 3]),
        ("no_model", None, None, None, None),
        ("unsupported_dataset", None, None, None, None),
    ]
    assert (
        responses[1].reason
        == "Model-predicted RUL 30.0 cycles is above the 30-cycle threshold."
    )


def test_dashboard_combines_engine_details_and_fleet_metrics(spark, three_engines):
    critical, borderline, healthy = sorted(
        maintenance.engine_dashboard(spark, three_engines).collect()
    )
    assert [row.gauge_percent for row in (critical, borderline, healthy)] == [
        8,
        24,
        100,
    ]
    assert (
        critical.latest_sensors[0],
        critical.priority,
        [manual.id for manual in critical.manuals],
    ) == (10, "HIGH", ["HOT"])
    assert (borderline.proposed_order, *healthy[-3:]) == (None, 3, 1, 80)


def test_multi_pass_backtest_ranks_more_accurate_older_checkpoint_first(
    spark, three_engines, monkeypatch
):
    monkeypatch.setattr(inference, "VERSIONS_PER_PASS", 1)
    assert_same_rows(
        inference.checkpoint_backtest(spark, three_engines)
        .drop("file_path", "dataset")
        .collect(),
        [
            (2, 1.5, math.sqrt(9 / 2), math.expm1(3 / 13), False, 1),
            (2, 11.5, math.sqrt(269 / 2), math.expm1(1) + math.expm1(10 / 13), True, 2),
        ],
    )


def test_patches_end_at_last_reading_and_include_padding(spark, tmp_path):
    tables = {
        "telemetry": make_engine_readings(1, sensor_1=range(1, 21)),
        "checkpoints": [make_linear_checkpoint(context_length=27)],
    }
    patches_df = windows.window_patches(spark, write_tables(tmp_path, **tables)).filter(
        col("channel") == "sensor_1"
    )
    assert sorted(row[3:] for row in patches_df.collect()) == [
        (0, 12, [1] * 4 + list(range(1, 13))),
        (1, 20, list(range(5, 21))),
    ]


def test_alert_lead_time_classifies_all_outcomes(spark, tmp_path):
    rul_pairs = [
        [(29, 40), (50, 29)],
        [(30, 29), (20, 28)],
        [(40, 10)],
        [(10, 40)],
        [(30, 30), (math.nan, 1)],
    ]
    rows = [
        dict(
            row_no=9 * unit + cycle,
            dataset="D",
            unit_number=unit,
            cycle=cycle,
            predicted_rul=pred,
            actual_rul=label,
        )
        for unit, unit_pairs in enumerate(rul_pairs)
        for cycle, (pred, label) in enumerate(unit_pairs)
    ]
    actual = sorted(
        accuracy.alert_lead_time(
            spark, write_tables(tmp_path, predictions=rows)
        ).collect()
    )
    assert [row[2:] for row in actual] == [
        (0, 40, 1, 1, "in_time"),
        (1, 28, 0, -1, "late"),
        (None, None, 0, None, "missed"),
        (0, 40, None, None, "unconfirmed"),
        (None, None, None, None, "quiet"),
    ]


def test_monitoring_detects_missed_schedules_and_consecutive_failures(spark, tmp_path):
    def make_metric_point(job, day, resource, metric, value, status=None):
        labels = {"resource_type": resource, "metric_type": metric, "status": status}
        return {
            "ts": datetime(2025, 3, day, 2),
            "job_name": job,
            "point_value": value,
            **labels,
        }

    def make_trigger(job, day):
        epoch_ms = (datetime(2025, 3, day, 2) - datetime(1970, 1, 1)) // timedelta(
            milliseconds=1
        )
        return make_metric_point(
            job, day, "cloud_scheduler_job", "last_job_run_time", epoch_ms
        )

    attempts = [
        (3, "failed"),
        (4, "failed"),
        (5, "failed"),
        (5, "succeeded"),
        (6, "failed"),
        (8, "failed"),
    ]
    points = [
        make_metric_point(
            "a", day, "run_job", "completed_task_attempt_count", 2, status
        )
        for day, status in attempts
    ]
    points += [
        make_trigger("a", 3),
        make_trigger("a", 6),
        make_trigger("b", 7),
        make_trigger("b", 8),
    ]
    points_with_ids = [
        {"point_id": point_id, **row} for point_id, row in enumerate(points)
    ]
    data_dir = write_tables(tmp_path, monitor_points=points_with_ids * 2)

    assert sorted(
        map(tuple, monitoring.missed_schedules(spark, data_dir).collect())
    ) == [
        ("a", date(2025, 3, 4), date(2025, 3, 5), 2, False),
        ("a", date(2025, 3, 7), date(2025, 3, 8), 2, True),
    ]
    alerts = sorted(monitoring.retrain_failure_alerts(spark, data_dir).collect())
    assert [(row.run_day.day, row.days_down) for row in alerts] == [
        (3, 1),
        (4, 2),
        (5, 0),
        (6, 1),
        (8, 1),
    ]
    assert alerts[2][2:5] == (2, 2, True)


def test_run_is_degraded_when_mae_exceeds_five_run_median_by_over_ten_percent(
    spark, tmp_path
):
    mae_values = [10, 11, math.nan, 12, 30, 10, 10, 12.2]
    entry = {"dataset": "D", "entry_name": "test_mae", "logged_at": START}
    rows = [
        {**entry, "entry_id": run_id, "run_id": run_id, "entry_value": mae}
        for run_id, mae in enumerate(mae_values)
    ]
    actual = sorted(
        experiments.metric_degradation_alerts(
            spark, write_tables(tmp_path, run_log=rows)
        ).collect()
    )
    assert [row.baseline_mae for row in actual] == [None, 10, 10.5, 11, 11.5, 11, 11]
    assert [row.run_id for row in actual if row.degraded] == [3, 4, 7]
