"""Streams end where the batch jobs do, whatever the order of the rows and even if they are stopped midway."""

import itertools
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests import awkward_tables
from tests.support import (
    read_all_versions,
    assert_matches_sql,
    assert_same_rows,
    checkpoint,
    history,
    make_linear_checkpoint,
    make_reading,
    run_sql,
    write_rows,
    write_tables,
)
from wearline.operators.scoring import select_serving_models
from wearline.plans import deliveries, fleet, maintenance, sql
from wearline.plans.telemetry import update_labels
from wearline.sources.storage import engine_bucket
from wearline.streaming import operations, telemetry


class StreamHarness:
    """Feed batches of a table's rows to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, base_dir, job, table, *job_args):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.table = table
        self.arguments = job_args
        (base_dir / "inbox").mkdir()

    def add(self, rows):
        write_rows(
            self.folder / "inbox" / f"{len(list(self.folder.glob('inbox/*')))}.parquet",
            self.table,
            rows,
        )
        return self

    def run(self):
        return self.job(
            self.spark, f"{self.folder}/inbox", f"{self.folder}/output", *self.arguments
        )

    def stored(self, name):
        return read_all_versions(self.spark, f"{self.folder}/output/{name}")

    def state_written(self, batch_id, state_var, operator=0):
        """Return the state store keys for which the given batch wrote the state variable."""
        options = {
            "readChangeFeed": True,
            "changeStartBatchId": batch_id,
            "changeEndBatchId": batch_id,
        }
        reader = self.spark.read.format("statestore").options(
            stateVarName=state_var, operatorId=operator, **options
        )
        return sorted(
            tuple(row.key)
            for row in reader.load(f"{self.folder}/output/_checkpoint").collect()
        )


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "tables", **awkward_tables.build_edge_case_tables())


@pytest.fixture
def replay(spark, tmp_path, data_dir, monkeypatch):
    """Stream a table in two randomly ordered batches, failing the second after one of its writes and restarting."""

    def run(job, table, *job_args, stop_after=1):
        rows = [
            row.asDict()
            for row in spark.read.parquet(f"{data_dir}/{table}.parquet").collect()
        ]
        random.Random(0).shuffle(rows)
        harness = StreamHarness(spark, tmp_path, job, table, *job_args)
        harness.add(rows[::2]).run()

        original_write = DataFrameWriter.parquet
        write_counter = itertools.count(1)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            if next(write_counter) == stop_after:
                raise InterruptedError("stopped midway")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped midway"
        ):
            patch.setattr(DataFrameWriter, "parquet", write_then_fail)
            harness.add(rows[1::2]).run()

        # From here on every table is compacted as soon as it has two versions.
        monkeypatch.setattr("wearline.sources.storage.MAX_VERSIONS", 1)
        return harness, harness.run()

    return run


def test_raw_ingest_writes_each_line_exactly_once(spark, data_dir, replay):
    harness, counts = replay(telemetry.stream_raw_ingest, "raw_lines")
    parsed = deliveries.parse_sensor_lines(
        spark.read.parquet(f"{data_dir}/raw_lines.parquet")
    )
    with_reason = parsed.withColumn("reason", col("status"))
    is_valid = col("status") == "ok"
    for stored, predicate in (
        (harness.stored("lines"), is_valid),
        (harness.stored("quarantine"), ~is_valid),
    ):
        assert_same_rows(
            stored.collect(),
            with_reason.filter(predicate).select(*stored.columns).collect(),
        )

    expected = [
        (1, "FD001", "test", 177, 1, 0, 3),
        (1, "FD001", "train", 5, 3, 15, 5),
        (2, "FD001", "test", 3, 0, 0, 1),
    ]
    assert_same_rows(counts.collect(), expected)


@pytest.mark.parametrize(
    "stop_after", [1, 2], ids=["after the quarantine", "after the readings"]
)
def test_telemetry_merge_matches_batch_cleaning(data_dir, replay, stop_after):
    harness, readings = replay(
        telemetry.stream_telemetry_merge, "telemetry", stop_after=stop_after
    )
    assert_matches_sql(
        readings,
        data_dir,
        f"SELECT * EXCLUDE (received_at) FROM ({sql.load_statement('clean_readings')})",
    )
    assert harness.stored("quarantine").count() == 6


def test_latest_readings_match_tail_of_each_engine_history(spark, tmp_path, data_dir):
    rows = [
        row.asDict()
        for row in spark.read.parquet(f"{data_dir}/telemetry.parquet").collect()
    ]
    random.Random(0).shuffle(rows)
    harness = StreamHarness(
        spark, tmp_path, telemetry.stream_latest_readings, "telemetry"
    )
    first_batch_result = harness.add(rows[::2]).run().collect()
    harness.add(rows[1::2]).run()

    # Simulate a failure between writing the second batch's state and committing the batch.
    for commit_file in tmp_path.glob("output/_checkpoint/commits/*1*"):
        commit_file.unlink()
    assert_same_rows(
        telemetry.read_latest(spark, f"{tmp_path}/output").collect(), first_batch_result
    )
    latest = harness.run()
    statement = """-- uses: clean_readings
        SELECT dataset, unit_nr, time_in_cycles,
               row_number() OVER (PARTITION BY dataset, unit_nr ORDER BY time_in_cycles DESC) AS recency,
               reading_id, channels
        FROM clean_readings WHERE split = 'test' QUALIFY recency <= 36"""
    assert_matches_sql(latest, data_dir, sql.with_dependencies(statement))


def test_latest_readings_state_is_written_only_for_changed_engines(spark, tmp_path):
    rows = [
        make_reading("FD001", "test", unit, cycle)
        for unit in range(300)
        for cycle in (5, 6, 7)
    ]
    harness = StreamHarness(
        spark, tmp_path, telemetry.stream_latest_readings, "telemetry", 3
    )
    harness.add(rows).run()

    duplicates = rows[-30:]
    stale = [make_reading("FD001", "test", unit, 1) for unit in range(150, 160)]
    latest = harness.add(
        [make_reading("FD001", "test", unit, 8) for unit in range(100)]
        + duplicates
        + stale
    ).run()
    assert harness.state_written(1, "latest") == [
        ("FD001", unit) for unit in range(100)
    ]
    assert dict(latest.groupBy("time_in_cycles").count().collect()) == {
        5: 200,
        6: 300,
        7: 300,
        8: 100,
    }


def test_correcting_old_outlier_changes_diagnosis_and_updates_one_block(
    spark, tmp_path
):
    def make_drifting_reading(unit, cycle):
        drift = float(cycle >= 980)
        return make_reading(
            "FD001",
            "test",
            unit,
            cycle,
            sensor_2=9 * drift,
            **{f"sensor_{n}": drift for n in (7, 8, 9)},
        )

    rows = [
        make_drifting_reading(unit, cycle) for unit in (1, 2) for cycle in range(1000)
    ]
    # The outlier inflates the baseline variance of the sensor that drifts most, masking its drift.
    rows[3]["sensor_2"] = 1e41
    data_dir = write_tables(tmp_path / "tables", checkpoints=[make_linear_checkpoint()])
    harness = StreamHarness(
        spark, tmp_path, telemetry.stream_fleet_triage, "telemetry", data_dir
    )
    with_outlier, clean = sorted(harness.add(rows).run().collect())
    assert (
        "compressor" in with_outlier.hypothesis
        and "core-temperature" in clean.hypothesis
    )

    assert {
        row.hypothesis
        for row in harness.add([make_drifting_reading(1, 3)]).run().collect()
    } == {clean.hypothesis}
    assert harness.state_written(1, "summary") == [("FD001", 1)]
    assert harness.state_written(1, "block", operator=1) == [("FD001", 1, 0)]


def test_label_update_does_not_read_or_rewrite_unaffected_buckets(spark, tmp_path):
    rows = [
        row for unit in range(40) for row in history("FD001", "test", unit, range(12))
    ]
    update_labels(
        spark, write_tables(tmp_path / "tables", telemetry=rows), f"{tmp_path}/output"
    )

    bucket = (
        spark.createDataFrame([("FD001", 7)], "dataset string, unit_nr bigint")
        .select(engine_bucket())
        .first()[0]
    )
    other_files = [
        path
        for path in tmp_path.glob("output/*/*/bucket=*/*.parquet")
        if f"bucket={bucket}" not in path.parts
    ]
    for path in other_files:
        path.write_text("deliberately broken for this test")

    new_rows = [make_reading("FD001", "test", 7, 99)]
    update_labels(
        spark,
        write_tables(tmp_path / "later", telemetry=new_rows),
        f"{tmp_path}/output",
    )
    assert other_files and all(
        path.read_text() == "deliberately broken for this test" for path in other_files
    )


def test_streaming_triage_matches_batch_triage(spark, data_dir, replay):
    harness, decisions = replay(telemetry.stream_fleet_triage, "telemetry", data_dir)
    models = select_serving_models(
        spark.read.parquet(f"{data_dir}/checkpoints.parquet")
    )
    assessed = fleet.assess_engines(
        spark.read.parquet(f"{data_dir}/telemetry.parquet"), models, 30
    )
    expected = assessed.withColumn(
        "risk_band", fleet.risk_band(col("predicted_rul"))
    ).select(*decisions.columns)
    assert_same_rows(decisions.collect(), expected.collect())

    decision_keys = (
        harness.stored("decisions").select("dataset", "unit_nr", "batch_id").collect()
    )
    assert len(decision_keys) == len(set(decision_keys))


def test_rescores_only_changed_engines_after_context_length_increase(spark, tmp_path):
    stale = make_reading("FD001", "test", 2, 9)
    rows = [
        row
        for unit in (1, 2, 3)
        for row in history("FD001", "test", unit, range(70), cycles_left=200)
    ]
    correction = {
        **rows[-30],
        "reading_id": 10**9,
        "sensor_2": rows[-30]["sensor_2"] + 1,
    }
    initial_model, upgraded_model = (
        checkpoint("FD001", context_length=length) for length in (12, 56)
    )
    initial_dir = write_tables(tmp_path / "a", checkpoints=[initial_model])
    upgraded_dir = write_tables(
        tmp_path / "b", checkpoints=[upgraded_model], telemetry=[*rows, correction]
    )

    harness = StreamHarness(
        spark, tmp_path, telemetry.stream_fleet_triage, "telemetry", initial_dir
    )
    harness.add(rows).run()
    harness.arguments = (upgraded_dir,)
    decisions = harness.add([rows[0], stale, correction]).run()

    decision_keys = harness.stored("decisions").select("unit_nr", "batch_id").collect()
    assert_same_rows(decision_keys, [(1, 0), (2, 0), (3, 0), (3, 1)])
    statement = f"SELECT predicted_rul FROM ({sql.load_statement('fleet_scoring')}) WHERE unit_nr = 3"
    assert_matches_sql(
        decisions.filter(col("unit_nr") == 3).select("predicted_rul"),
        upgraded_dir,
        statement,
    )

    harness.arguments = (
        write_tables(
            tmp_path / "c", checkpoints=[checkpoint("FD001", context_length=60)]
        ),
    )
    with pytest.raises(StreamingQueryException, match="fewer than 60 readings"):
        harness.add([make_reading("FD001", "test", 1, 99)]).run()


def test_job_health_counts_each_point_once(data_dir, replay):
    _, buckets = replay(operations.stream_job_health, "monitor_points")
    statement = """-- uses: finished_attempts
        SELECT bucket_start, sum(if(status = 'succeeded', point_value, 0)) AS succeeded,
               sum(if(status = 'failed', point_value, 0)) AS failed,
               sum(point_value) - succeeded - failed AS other_attempts,
               100 * succeeded / nullif(sum(point_value), 0) AS success_percent
        FROM finished_attempts GROUP BY bucket_start"""
    assert_matches_sql(buckets, data_dir, sql.with_dependencies(statement))


def test_job_health_deduplicates_by_point_id_across_restarts(spark, tmp_path):
    failure = awkward_tables.build_edge_case_tables()["monitor_points"][0]
    harness = StreamHarness(
        spark, tmp_path, operations.stream_job_health, "monitor_points"
    )
    harness.add([failure]).run()
    buckets = harness.add(
        [{**failure, "job_name": "renamed"}, {**failure, "point_id": 1000}]
    ).run()
    assert [row.failed for row in buckets.collect()] == [2]


def test_job_health_drops_points_older_than_watermark(spark, tmp_path):
    daily_failures = awkward_tables.build_edge_case_tables()["monitor_points"][:5]
    harness = StreamHarness(
        spark, tmp_path, operations.stream_job_health, "monitor_points", "36 hours"
    )
    harness.add(daily_failures[-1:]).run()
    buckets = harness.add(daily_failures).run().filter(col("failed") == 1).collect()
    assert sorted(row.bucket_start.day for row in buckets) == [12, 13]


def test_scheduler_keeps_max_value_per_bucket(data_dir, replay):
    _, buckets = replay(operations.stream_scheduler_last_run, "monitor_points")
    assert_matches_sql(
        buckets, data_dir, sql.load_statement("monitor_scheduler_last_run")
    )


@pytest.mark.parametrize(
    "stop_after", [1, 2], ids=["after the quarantine", "after the orders"]
)
def test_intake_creates_one_order_per_request_with_consecutive_ids(
    data_dir, replay, stop_after
):
    harness, orders = replay(
        operations.stream_work_order_intake,
        "tool_calls",
        data_dir,
        stop_after=stop_after,
    )
    expected = run_sql(data_dir, sql.load_statement("create_work_orders")).filter(
        "call_id IS NOT NULL"
    )
    assert_same_rows(
        orders.drop("id").collect(),
        expected.select(", ".join(orders.drop("id").columns)).fetchall(),
    )
    assert sorted(row.id for row in harness.stored("work_orders").collect()) == [
        3,
        4,
        9,
        70,
        71,
        72,
        73,
    ]
    assert harness.stored("rejected_calls").count() == 1


def test_streaming_stock_matches_batch_upsert(spark, data_dir, replay):
    _, stock = replay(operations.stream_spare_stock, "spare_loads", data_dir)
    merged = maintenance.spare_stock_upsert(spark, data_dir).drop("load_id")
    assert_same_rows(
        stock.collect(), merged.select("*", maintenance.stock_status()).collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        telemetry.stream_raw_ingest,
        telemetry.stream_telemetry_merge,
        telemetry.stream_latest_readings,
        operations.stream_job_health,
        operations.stream_scheduler_last_run,
    ],
)
def test_stream_without_input_returns_no_rows(spark, tmp_path, job):
    assert StreamHarness(spark, tmp_path, job, table=None).run().collect() == []
