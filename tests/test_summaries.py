"""Tests for exact summary merges and retractions, and point-in-time views of engine histories."""

import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import settings

from tests.support import START, make_linear_checkpoint, make_reading, write_tables
from wearline.plans import fleet


def reference_span_stats(values):
    recent = values[-min(20, max(5, len(values) // 4)) :]
    baseline = values[: max(len(recent), len(values) - len(recent))]
    return [np.mean(baseline), np.std(baseline), np.mean(recent), recent[0], recent[-1]]


def test_triage_replay_uses_readings_as_of_call_time(spark, tmp_path):
    def at_hour(hour):
        return START + timedelta(hours=hour)

    # The prediction is the latest sensor_1 value. The third row corrects the second.
    rows = [
        make_reading(
            "FD001", "test", 7, cycle, 0.0, sensor_1=value, received_at=at_hour(hour)
        )
        for hour, cycle, value in [(1, 1, 50.0), (2, 2, 20.0), (3, 2, 10.0)]
    ]
    calls = [
        {"call_id": hour, "called_at": at_hour(hour), "tool": "triage", "engine_id": 7}
        for hour in range(4)
    ]
    calls.append({**calls[1], "call_id": 4, "rul_threshold": 60.0})
    manuals = [
        {"entry_no": 1, "id": "GEN-1", "content": "sensor_1"},
        {"entry_no": 2, "id": "OTHER"},
    ]
    tables = {
        "telemetry": rows,
        "tool_calls": calls * 2,
        "checkpoints": [make_linear_checkpoint()],
        "manuals": manuals,
    }
    data_dir = write_tables(tmp_path, **tables)

    results = sorted(fleet.triage_call_replay(spark, data_dir, data_dir).collect())
    assert [
        (
            row.status,
            row.latest_cycle,
            row.predicted_rul,
            row.priority,
            row.manual_titles,
        )
        for row in results
    ] == [
        ("engine_not_found", None, None, None, None),
        ("ok", 1, 50, None, None),
        ("ok", 2, 20, "MEDIUM", [None]),
        ("ok", 2, 10, "HIGH", [None]),
        ("ok", 1, 50, "LOW", [None]),
    ]
    assert (
        "Evidence: sensor_1 (anomaly score 1.00), sensor_2 (anomaly score 0.00)"
        in results[2].failure_mode_id
    )
    assert sorted(spark.read.parquet(f"{data_dir}/triage_answers").collect()) == results

    (full_history_result,) = fleet.triage_call_replay(
        spark, data_dir, call_ids=[0], hindsight=True
    ).collect()
    assert (
        full_history_result[1:]
        == results[3][1:]
        == tuple(fleet.triage_engine(spark, data_dir, 7, "fd001").first())
    )
