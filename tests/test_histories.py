"""Test that segmenting histories preserves their windows and bounds segment size for any history length."""

import re

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, row_number

from tests.awkward_tables import RIG_CYCLES
from tests.support import START, assert_matches_sql, make_reading, write_tables
from wearline.operators.histories import (
    segment_histories,
    filter_by_engines,
    map_windows,
    build_strided_windows,
)
from wearline.plans import inference, sql, telemetry, windows
from wearline.plans.fleet import latest_readings_requests

CYCLE_GAPS = st.lists(
    st.sampled_from([1, 1, 1, 2, 1500, 4096, 10**12]), min_size=1, max_size=60
)


def make_readings_df(spark, cycles_by_unit):
    rows = [
        ("D", "test", unit, cycle, [cycle / 1])
        for unit, cycles in enumerate(cycles_by_unit)
        for cycle in cycles
    ]
    schema = "dataset string, split string, unit_nr bigint, time_in_cycles bigint, channels array<double>"
    return spark.createDataFrame(rows, schema)


def collect_windows(segments_df, length, stride=1):
    schema = "window_values array<array<double>>"
    return map_windows(
        segments_df,
        "channels",
        length,
        lambda _, windows: [windows],
        schema,
        stride=stride,
    ).collect()


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    gaps=st.lists(CYCLE_GAPS, min_size=8, max_size=20),
    length=st.integers(1, 12),
    stride=st.integers(1, 5),
)
@example(
    gaps=[np.diff([0, *RIG_CYCLES]).tolist(), [1] * 56, [1] * 55], length=56, stride=3
)
def test_segmented_windows_match_full_history_slices(spark, gaps, length, stride):
    histories = [np.cumsum(unit_gaps).tolist() for unit_gaps in gaps]
    segments_df, _ = segment_histories(make_readings_df(spark, histories), length - 1)
    expected = [
        (unit, cycles[start], cycles[start : start + length])
        for unit, cycles in enumerate(histories)
        for start in range(0, len(cycles) - length + 1, stride)
    ]
    strided_windows = build_strided_windows(
        segments_df, "channels", length, stride
    ).collect()
    for actual in (collect_windows(segments_df, length, stride), strided_windows):
        assert (
            sorted(
                (row.unit_nr, row.start_cycle, np.ravel(row.window_values).tolist())
                for row in actual
            )
            == expected
        )


@pytest.mark.parametrize(
    ("length", "stride", "expected"),
    [
        (4, 2, [[1, 2, 4, 5], [4, 5, 4095, 4096], [4095, 4096, 4097, 4100]]),
        (5, 3, [[1, 2, 4, 5, 4095], [5, 4095, 4096, 4097, 4100]]),
        (2, 4, [[1, 2], [4095, 4096]]),
        (10, 1, []),
    ],
    ids=["whole panes", "a part of the last pane", "gaps between windows", "too short"],
)
def test_sliding_windows_match_expected_values(
    spark, tmp_path, length, stride, expected
):
    rows = [
        make_reading("D", "train", 1, cycle, float(cycle))
        for cycle in (1, 2, 4, 5, 4095, 4096, 4097, 4100, 4101)
    ]
    actual = sorted(
        windows.sliding_windows(
            spark, write_tables(tmp_path, telemetry=rows * 2), length, stride
        ).collect()
    )
    assert [row[3:] for row in actual] == [
        (
            cycles[-1],
            cycles[0],
            min(4101 - cycles[-1], 125),
            [[cycle] * 24 for cycle in cycles],
        )
        for cycles in expected
    ]


@pytest.fixture(scope="module")
def histories_dir(spark, tmp_path_factory, awkward_dir):
    """Store histories, then add a newer, incomplete version to simulate an interrupted write."""
    output_dir = tmp_path_factory.mktemp("it's stored")
    telemetry.store_histories(spark, awkward_dir, str(output_dir))
    (output_dir / "histories/version=000009/length=56/buckets=8").mkdir(parents=True)
    return f"{output_dir}/histories"


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (telemetry.rul_labels, "Exchange|Sort"),
        (windows.window_features, "Exchange|Sort"),
        (windows.sliding_windows, "Exchange"),
        (inference.evaluate_models, "Sort"),
    ],
)
def test_stored_histories_match_sql_without_redundant_shuffle_or_sort(
    spark, awkward_dir, histories_dir, capsys, job, absent
):
    result_df = job(spark.newSession(), awkward_dir, histories_dir=histories_dir)
    result_df.explain("formatted")
    assert not re.search(
        rf"^\(\d+\) ({absent})\b", capsys.readouterr().out, re.MULTILINE
    )
    assert_matches_sql(result_df, awkward_dir, sql.load_statement(job.__name__))


def test_stored_histories_raise_for_oversized_window_or_missing_table(
    spark, awkward_dir, histories_dir
):
    with pytest.raises(ValueError, match="56 readings, not 57"):
        windows.window_features(spark, awkward_dir, 57, histories_dir)
    with pytest.raises(FileNotFoundError):
        telemetry.rul_labels(spark, awkward_dir, awkward_dir)


def test_long_history_is_split_into_bounded_segments(spark):
    segments_df, _ = segment_histories(
        make_readings_df(spark, [range(50_000)]), lookback=55
    )
    assert (
        segments_df.groupBy("block").count().agg(F.max("count")).first()[0] == 4096 + 55
    )

    position = col("rows_skipped") + row_number().over(
        Window.partitionBy("block").orderBy("time_in_cycles")
    )
    non_overlap_df = segments_df.withColumn(
        "in_place", position == col("time_in_cycles") + 1
    ).filter(~col("lead_in"))
    assert tuple(non_overlap_df.agg(F.count("*"), count_if("in_place")).first()) == (
        50_000,
        50_000,
    )


def test_segments_are_unchanged_when_routes_exceed_broadcast_limit(spark, monkeypatch):
    readings_df = make_readings_df(spark, [RIG_CYCLES])
    expected = sorted(segment_histories(readings_df, 9)[0].collect())
    monkeypatch.setattr("wearline.operators.histories.MAX_BROADCAST_ROWS", 0)
    assert sorted(segment_histories(readings_df, 9)[0].collect()) == expected


@pytest.mark.parametrize("broadcast_limit", [2, 1], ids=["broadcast", "salted"])
def test_filter_by_engines_with_broadcast_and_salted_joins(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "wearline.operators.histories.MAX_BROADCAST_ROWS", broadcast_limit
    )
    engines_df = spark.range(1, 3).select(
        lit("D").alias("dataset"), col("id").alias("unit_nr")
    )
    filtered_df = filter_by_engines(
        make_readings_df(spark, [range(9), range(12_000), range(5)]), engines_df
    )
    assert dict(filtered_df.groupBy("unit_nr").count().collect()) == {1: 12_000, 2: 5}


@pytest.mark.parametrize("count", [3, 5000])
def test_latest_readings_returns_requested_count_from_long_history(
    spark, tmp_path, count
):
    rows = [make_reading("FD001", "test", 1, cycle) for cycle in range(20_000)]
    call = {
        "call_id": 1,
        "called_at": START,
        "tool": "get_latest_readings",
        "engine_id": 1,
        "num_cycles": count,
    }
    (response,) = latest_readings_requests(
        spark, write_tables(tmp_path, telemetry=rows, tool_calls=[call])
    ).collect()
    assert [row.cycle for row in response.readings] == list(
        range(20_000 - count, 20_000)
    )


def test_map_windows_raises_when_lookback_is_too_short(spark):
    segments_df, _ = segment_histories(
        make_readings_df(spark, [range(4090, 4100)]), lookback=2
    )
    with pytest.raises(Exception, match="lead-in is too short for windows of 4"):
        collect_windows(segments_df, 4)
