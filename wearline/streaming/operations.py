"""Operational streaming jobs: retraining job health, work order intake and spare parts inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, try_divide, when, window

from wearline.plans.maintenance import (
    get_or_create_order_table,
    stock_status,
    get_or_create_stock_table,
    upsert_stock_loads,
    ingest_order_calls,
)
from wearline.plans.monitoring import (
    ATTEMPT_BUCKET,
    TRIGGER_BUCKET,
    finished_attempts,
    filter_schedule_triggers,
)
from wearline.schema import MONITOR_POINTS_SCHEMA, SPARE_LOADS_SCHEMA, TOOL_CALLS_SCHEMA
from wearline.sources.storage import compact_versions, list_committed_versions

HEALTH_SCHEMA = (
    "bucket_start timestamp_ntz, succeeded bigint, failed bigint, other_attempts bigint, success_percent double, "
    "batch_id bigint"
)
TRIGGERS_SCHEMA = "job_name string, bucket_start timestamp_ntz, last_run_ms bigint"


def stream_job_health(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    max_lateness: str | None = None,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> DataFrame:
    """Maintain five-minute attempt counts and success rates for the retraining jobs in the `buckets` table.

    Spark's state store deduplicates points and holds the running sums; each micro-batch writes only the
    buckets it updated. By default there is no watermark, so point IDs stay in state indefinitely.
    Setting `max_lateness`, e.g. '60 days', bounds that state and drops points older than the watermark.
    """
    table_dir = f"{output_dir}/buckets"
    points = (
        spark.readStream.schema(MONITOR_POINTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .withColumn("measured_at", col("ts").cast("timestamp"))
    )
    if max_lateness:
        points = points.withWatermark("measured_at", max_lateness)

    attempts = col("point_value")
    status = col("status")
    success_count = F.sum(when(status == "succeeded", attempts).otherwise(0))
    buckets = (
        finished_attempts(
            points, ["point_id", "measured_at"] if max_lateness else ["point_id"]
        )
        .groupBy(window("ts", ATTEMPT_BUCKET)["start"].alias("bucket_start"))
        .agg(
            success_count.alias("succeeded"),
            F.sum(when(status == "failed", attempts).otherwise(0)).alias("failed"),
            F.sum(
                when(status.isin("succeeded", "failed"), 0).otherwise(attempts)
            ).alias("other_attempts"),
            try_divide(100.0 * success_count, F.sum(attempts)).alias("success_percent"),
        )
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        latest_counts = max_by(
            struct(
                "succeeded", "failed", "other_attempts", "success_percent", "batch_id"
            ),
            "batch_id",
        )
        return (
            df.groupBy("bucket_start")
            .agg(latest_counts.alias("last"))
            .select("bucket_start", "last.*")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        versioned_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        versioned_df.write.mode("overwrite").parquet(f"{table_dir}/version={batch_id}")
        compact_versions(spark, table_dir, get_latest_counts)

    (
        buckets.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
        .awaitTermination()
    )
    return get_latest_counts(
        spark.read.schema(HEALTH_SCHEMA).parquet(
            *list_committed_versions(spark, table_dir)
        )
    ).drop("batch_id")


def stream_scheduler_last_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each schedule's latest trigger time per minute in the `buckets` table.

    `max` is unaffected by duplicates and arrival order, so the output table is the only state needed.
    """
    table_dir = f"{output_dir}/buckets"

    def get_last_run_per_minute(df: DataFrame) -> DataFrame:
        return df.groupBy("job_name", "bucket_start").agg(
            F.max("last_run_ms").alias("last_run_ms")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_last_run_per_minute(batch_df).write.mode("overwrite").parquet(
            f"{table_dir}/version={batch_id}"
        )
        compact_versions(spark, table_dir, get_last_run_per_minute)

    reader = spark.readStream.schema(MONITOR_POINTS_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    bucket_start = window("ts", TRIGGER_BUCKET)["start"]
    (
        filter_schedule_triggers(reader.parquet(source_dir))
        .select(
            "job_name",
            bucket_start.alias("bucket_start"),
            col("point_value").alias("last_run_ms"),
        )
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
        .awaitTermination()
    )
    return get_last_run_per_minute(
        spark.read.schema(TRIGGERS_SCHEMA).parquet(
            *list_committed_versions(spark, table_dir)
        )
    )


def stream_work_order_intake(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    data_dir: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> DataFrame:
    """Create exactly one work order per request, deduplicating retries, and return the created orders.

    The `work_orders` table is initialized from `data_dir`. Invalid calls are quarantined in `rejected_calls`.
    """
    initial_orders = spark.read.parquet(f"{data_dir}/work_orders.parquet")
    table_dir = f"{output_dir}/work_orders"
    quarantine_dir = f"{output_dir}/rejected_calls"
    (
        spark.readStream.schema(TOOL_CALLS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .select(
            "call_id",
            "called_at",
            "tool",
            "engine_id",
            "priority",
            "description",
            "failure_mode_id",
        )
        .writeStream.foreachBatch(
            lambda calls, _batch_id: ingest_order_calls(
                calls, initial_orders, table_dir, quarantine_dir
            )
        )
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
        .awaitTermination()
    )
    return (
        get_or_create_order_table(initial_orders, table_dir)
        .filter(col("call_id").isNotNull())
        .select(
            "call_id",
            "id",
            "engine_id",
            "priority",
            "description",
            "failure_mode_id",
            "status",
            "created_at",
        )
    )


def stream_spare_stock(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    data_dir: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> DataFrame:
    """Upsert streamed stock loads into `spare_stock`, and return the inventory with its low-stock status.

    The table is initialized from `data_dir`. Invalid loads are quarantined in `rejected_loads`.
    """
    initial_stock = spark.read.parquet(f"{data_dir}/spare_stock.parquet")
    table_dir = f"{output_dir}/spare_stock"
    quarantine_dir = f"{output_dir}/rejected_loads"
    (
        spark.readStream.schema(SPARE_LOADS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .writeStream.foreachBatch(
            lambda loads, _batch_id: upsert_stock_loads(
                loads, initial_stock, table_dir, quarantine_dir
            )
        )
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
        .awaitTermination()
    )
    return (
        get_or_create_stock_table(initial_stock, table_dir)
        .drop("load_id")
        .withColumn("stock_status", stock_status())
    )
