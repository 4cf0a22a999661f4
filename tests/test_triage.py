"""Tests that triage diagnoses histories of any length in a single pass and runs few Spark jobs."""

import pytest
from pyspark.sql.functions import col, count_if

from tests.support import assert_same_rows, checkpoint, history, write_tables
from wearline.operators import histories
from wearline.operators.scoring import select_serving_models
from wearline.plans import fleet
from wearline.sources.storage import checkpoint_with_metrics


@pytest.mark.parametrize("max_broadcast_rows", [histories.MAX_BROADCAST_ROWS, 0])
def test_spans_from_latest_readings_match_full_histories(
    spark, tmp_path, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(histories, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    # Cover the boundary lengths where the span rule changes. The longer histories cross several blocks.
    lengths = [1, 4, 5, 9, 10, 23, 24, 79, 80, 81, 200]
    rows = [
        row
        for length in lengths
        for row in history("FD001", "test", length, range(1, 70 * length, 70))
    ]
    data_dir = write_tables(
        tmp_path,
        telemetry=rows + rows[::7],
        checkpoints=[checkpoint("FD001", context_length=3)],
    )

    models_df = select_serving_models(
        spark.read.parquet(f"{data_dir}/checkpoints.parquet")
    )
    assessed_df = fleet.assess_engines(
        spark.read.parquet(f"{data_dir}/telemetry.parquet"), models_df, threshold=1e9
    )
    expected_df = fleet.root_cause_hypotheses(spark, data_dir)
    actual_rows = assessed_df.select(*expected_df.columns).collect()
    assert len(actual_rows) == len(lengths)
    assert_same_rows(actual_rows, expected_df.collect())


def test_triage_runs_at_most_33_spark_jobs(spark, tmp_path, sample_dir):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "triage")
    try:
        decisions = fleet.fleet_triage(spark, sample_dir, str(tmp_path)).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert any(row.manual_ids for row in decisions)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("triage")) <= 33


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_checkpoint_metrics_count_each_row_once(spark, n_rows):
    df, metrics = checkpoint_with_metrics(
        spark.range(n_rows).repartition(3), even=count_if(col("id") % 2 == 0)
    )
    assert (df.count(), metrics) == (n_rows, {"even": n_rows // 2})
