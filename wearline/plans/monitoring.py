"""Monitoring reports for the retraining jobs and their daily schedules.

Late-arriving points are counted by event time. Timestamps are timezone-naive UTC, so results do not
depend on the session time zone. Per-job window functions run after aggregation to one row per
calendar day, so a high-volume job does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    date_from_unix_date,
    floor,
    lag,
    lead,
    try_divide,
    unix_date,
    when,
)

ATTEMPT_BUCKET = "300 seconds"
TRIGGER_BUCKET = "60 seconds"
MILLISECONDS_PER_DAY = 86_400_000


def finished_attempts(
    points: DataFrame, key: Sequence[str] = ("point_id",)
) -> DataFrame:
    """Filter batch or streaming points to completed attempt counts, deduplicated by `key` (stateful for streams)."""
    return points.filter(
        (col("resource_type") == "run_job")
        & (col("metric_type") == "completed_task_attempt_count")
        & col("point_value").isNotNull()
    ).dropDuplicates(list(key))


def filter_schedule_triggers(points: DataFrame) -> DataFrame:
    """Return the points that report a schedule's last trigger time, in epoch milliseconds."""
    return points.filter(
        (col("resource_type") == "cloud_scheduler_job")
        & (col("metric_type") == "last_job_run_time")
        & col("point_value").isNotNull()
    )


def monitor_execution_counts(
    spark: SparkSession, data_dir: str, bucket: str = ATTEMPT_BUCKET
) -> DataFrame:
    """Count retraining attempts across all jobs by status and time bucket. A null status becomes 'unknown'."""
    attempts = finished_attempts(
        spark.read.parquet(f"{data_dir}/monitor_points.parquet")
    )
    return (
        attempts.fillna({"status": "unknown"})
        .groupBy(F.window("ts", bucket)["start"].alias("bucket_start"), "status")
        .agg(F.sum("point_value").alias("executions"))
    )


def monitor_success_rate(
    spark: SparkSession, data_dir: str, bucket: str = ATTEMPT_BUCKET
) -> DataFrame:
    """Compute the retraining success rate per time bucket. The rate is null if the attempt count is zero."""
    attempts = finished_attempts(
        spark.read.parquet(f"{data_dir}/monitor_points.parquet")
    )
    success_count = when(col("status") == "succeeded", col("point_value")).otherwise(0)
    return (
        attempts.groupBy(F.window("ts", bucket)["start"].alias("bucket_start"))
        .agg(
            F.sum("point_value").alias("attempts"),
            F.sum(success_count).alias("succeeded"),
        )
        .withColumn("success_percent", try_divide(100.0 * col("succeeded"), "attempts"))
    )


def monitor_scheduler_last_run(
    spark: SparkSession, data_dir: str, bucket: str = TRIGGER_BUCKET
) -> DataFrame:
    """Return the latest reported trigger time for each scheduled job and time bucket."""
    triggers = filter_schedule_triggers(
        spark.read.parquet(f"{data_dir}/monitor_points.parquet")
    )
    grouped_triggers = triggers.groupBy(
        "job_name", F.window("ts", bucket)["start"].alias("bucket_start")
    )
    return grouped_triggers.agg(F.max("point_value").alias("last_run_ms"))


def retrain_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job's failure days, whether it also succeeded that day, and its consecutive outage days so far."""
    attempts = finished_attempts(
        spark.read.parquet(f"{data_dir}/monitor_points.parquet")
    )
    failure_days = (
        attempts.groupBy("job_name", col("ts").cast("date").alias("run_day"))
        .agg(
            F.sum(
                when(col("status") == "failed", col("point_value")).otherwise(0)
            ).alias("failed"),
            F.sum(
                when(col("status") == "succeeded", col("point_value")).otherwise(0)
            ).alias("succeeded"),
        )
        .filter(col("failed") > 0)
        .withColumn("recovered", col("succeeded") > 0)
    )

    window = Window.partitionBy("job_name").orderBy("run_day")
    continues_outage = (date_diff("run_day", lag("run_day").over(window)) == 1) & ~lag(
        "recovered"
    ).over(window)
    days_in_outage = date_diff("run_day", F.max("outage_start").over(window)) + 1
    return (
        failure_days.withColumn(
            "outage_start", when(continues_outage, None).otherwise(col("run_day"))
        )
        .withColumn("days_down", when(col("recovered"), 0).otherwise(days_in_outage))
        .drop("outage_start")
    )


def missed_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a daily schedule did not trigger its job.

    Each schedule is checked from its first run through `horizon`, the latest event date across all schedules.
    """
    triggers = filter_schedule_triggers(
        spark.read.parquet(f"{data_dir}/monitor_points.parquet")
    )
    latest_event_day = triggers.select(unix_date(F.max("ts").cast("date"))).scalar()
    run_days = (
        triggers.filter(col("point_value") >= 0)
        .select(
            "job_name",
            floor(col("point_value") / MILLISECONDS_PER_DAY).alias("run_day"),
        )
        .distinct()
        .withColumn("horizon", latest_event_day)
        .filter(col("run_day") <= col("horizon"))
    )

    next_run_day = lead("run_day").over(
        Window.partitionBy("job_name").orderBy("run_day")
    )
    return (
        run_days.withColumn("last_idle_day", coalesce(next_run_day - 1, "horizon"))
        .filter(col("last_idle_day") > col("run_day"))
        .select(
            "job_name",
            date_from_unix_date((col("run_day") + 1).cast("int")).alias("first_missed"),
            date_from_unix_date(col("last_idle_day").cast("int")).alias("last_missed"),
            (col("last_idle_day") - col("run_day")).cast("int").alias("missed_days"),
            (col("last_idle_day") == col("horizon")).alias("ongoing"),
        )
    )
