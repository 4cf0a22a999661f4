"""Test the physical plan properties that jobs need to scale: JVM execution, join strategy, shuffles and pushdown."""

import re

import pytest

from wearline.plans import accuracy, fleet, maintenance, monitoring, telemetry, windows


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(job, *args):
        job(spark, awkward_dir, *args).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        fleet.fleet_kpis_by_threshold,
        fleet.root_cause_hypotheses,
        windows.window_patches,
        accuracy.error_quantile_bands,
        maintenance.order_spare_check,
        monitoring.missed_schedules,
    ],
)
def test_reports_run_in_jvm_without_cross_joins(plan_of, job):
    assert not re.search(
        "Python|Arrow|CartesianProduct|BroadcastNestedLoopJoin", plan_of(job)
    )


def test_scoring_applies_partial_deduplication_and_window_limit_before_two_shuffles(
    plan_of,
):
    plan = plan_of(fleet.fleet_scoring)
    assert (
        "EqualTo(split,test)" in plan
        and "partial_max_by(channels" in plan
        and "row_number(), 56, Partial" in plan
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_labels_join_on_block_key_without_shuffling_channels(plan_of):
    plan = plan_of(telemetry.rul_labels)
    assert re.search(r"ShuffledHashJoin\nLeft keys \[4\]: .*block", plan)
    assert "channels" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(dataset,FD001\).*In\(unit_nr",
        plan_of(telemetry.engine_history, "fd001", [7, 9]),
    )
    plan = plan_of(monitoring.monitor_scheduler_last_run)
    assert "EqualTo(metric_type,last_job_run_time)" in plan and "point_id" not in plan
