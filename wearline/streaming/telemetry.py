"""Streaming jobs on sensor data: ingest raw lines and incrementally update readings and triage decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    max_by,
    raise_error,
    size,
    struct,
    when,
)

from wearline.operators.histories import clean_telemetry, select_incomplete_rows
from wearline.operators.scoring import (
    get_max_context_length,
    score_latest_windows,
    select_serving_models,
)
from wearline.operators.summaries import MAX_RECENT, open_summaries
from wearline.plans.deliveries import FILE_KEY, parse_sensor_lines
from wearline.plans.fleet import DEFAULT_CYCLES, assess_summaries, risk_band
from wearline.schema import (
    ALERT_THRESHOLD,
    CONTEXT_LENGTH,
    CYCLE_COLUMN,
    RAW_LINES_SCHEMA,
    READING_KEY,
    SERVICE_ENGINE_KEY,
    TELEMETRY_SCHEMA,
)
from wearline.sources.storage import (
    compact_versions,
    ensure_checkpoint_dir,
    list_committed_versions,
)
from wearline.streaming.state import (
    track_latest_readings,
    track_engine_summaries,
    read_latest_state,
)

LINES_SCHEMA = (
    "drop_id bigint, dataset string, source string, line_no bigint, unit_nr bigint, time_in_cycles bigint, "
    "channels array<double>"
)
REJECTED_LINES_SCHEMA = "drop_id bigint, dataset string, source string, file_name string, line_no bigint, line_text string, reason string"
READINGS_SCHEMA = "dataset string, split string, unit_nr bigint, time_in_cycles bigint, reading_id bigint, channels array<double>"
DECISIONS_SCHEMA = (
    "dataset string, unit_nr bigint, latest_cycle bigint, operating_regime int, predicted_rul double, "
    "risk_band string, priority string, hypothesis string, batch_id bigint"
)
DECISION_COLUMNS = [
    "latest_cycle",
    "operating_regime",
    "predicted_rul",
    "risk_band",
    "priority",
    "hypothesis",
]


def stream_raw_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> DataFrame:
    """Parse incoming sensor lines, writing valid rows to `lines` and invalid rows to `quarantine`.

    Returns the accepted line, rejected line and distinct engine counts for each delivered file.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_sensor_lines(batch_df).persist()
        try:
            (
                parsed_df.filter(col("status") == "ok")
                .select(*FILE_KEY, "line_no", "unit_nr", CYCLE_COLUMN, "channels")
                .write.mode("overwrite")
                .partitionBy("dataset", "source")
                .parquet(f"{output_dir}/lines/version={batch_id}")
            )
            (
                parsed_df.filter(col("status") != "ok")
                .select(
                    *FILE_KEY,
                    "file_name",
                    "line_no",
                    "line_text",
                    col("status").alias("reason"),
                )
                .write.mode("overwrite")
                .parquet(f"{output_dir}/quarantine/version={batch_id}")
            )
        finally:
            parsed_df.unpersist()

    (
        spark.readStream.schema(RAW_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
        .awaitTermination()
    )

    lines_df = (
        spark.read.schema(LINES_SCHEMA)
        .option("basePath", output_dir)
        .parquet(*list_committed_versions(spark, f"{output_dir}/lines"))
    )
    quarantine_df = spark.read.schema(REJECTED_LINES_SCHEMA).parquet(
        *list_committed_versions(spark, f"{output_dir}/quarantine")
    )
    return (
        lines_df.unionByName(quarantine_df, allowMissingColumns=True)
        .groupBy(*FILE_KEY)
        .agg(
            count_if(col("reason").isNull()).alias("accepted"),
            count_if(col("reason") == "field_count").alias("field_count_errors"),
            count_if(col("reason") == "bad_value").alias("bad_value_errors"),
            count_distinct("unit_nr").alias("engines"),
        )
    )


def newest_readings(versions: DataFrame) -> DataFrame:
    """Deduplicate readings by engine and cycle, keeping the row with the highest `reading_id`."""
    return (
        versions.groupBy(*reversed(READING_KEY))
        .agg(
            F.max("reading_id").alias("reading_id"),
            max_by("channels", "reading_id").alias("channels"),
        )
        .select(*READING_KEY, "reading_id", "channels")
    )


def read_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the committed versions of a readings table, deduplicated by engine and cycle."""
    return newest_readings(
        spark.read.schema(READINGS_SCHEMA).parquet(
            *list_committed_versions(spark, table_dir)
        )
    )


def stream_telemetry_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> DataFrame:
    """Upsert complete rows into `readings` by engine and cycle, and write incomplete rows to `quarantine`.

    Each micro-batch writes only its own readings, so its cost does not grow with the table. Superseded rows
    are filtered out on read and permanently removed during compaction.
    """
    table_dir = f"{output_dir}/readings"

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        select_incomplete_rows(batch_df).write.mode("overwrite").parquet(
            f"{output_dir}/quarantine/version={batch_id}"
        )
        clean_telemetry(batch_df).drop("received_at").write.mode("overwrite").parquet(
            f"{table_dir}/version={batch_id}"
        )
        compact_versions(spark, table_dir, newest_readings)

    (
        spark.readStream.schema(TELEMETRY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
        .awaitTermination()
    )
    return read_readings(spark, table_dir)


def read_latest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the readings in the `stream_latest_readings` state store, as of its last completed micro-batch."""
    return read_latest_state(spark, f"{output_dir}/_checkpoint")


def stream_latest_readings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    count: int = DEFAULT_CYCLES,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> DataFrame:
    """Track the latest `count` readings for each in-service engine, ranked by `recency` starting at 1.

    The state store holds one row per engine, whose size is bounded regardless of history length. Each
    micro-batch writes state only for the engines it updates. Use `read_latest` to query the state at any time.
    """
    reader = spark.readStream.schema(TELEMETRY_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    (
        track_latest_readings(
            reader.parquet(source_dir).filter(col("split") == "test"), count
        )
        .writeStream.format("noop")
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
        .awaitTermination()
    )
    return read_latest(spark, output_dir)


def last_decisions(versions: DataFrame) -> DataFrame:
    """Deduplicate decisions by engine, keeping the row with the highest `batch_id`."""
    latest_decision = max_by(struct(*DECISION_COLUMNS, "batch_id"), "batch_id")
    return (
        versions.groupBy(*SERVICE_ENGINE_KEY)
        .agg(latest_decision.alias("last"))
        .select(*SERVICE_ENGINE_KEY, "last.*")
    )


def read_decisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest decision committed by `stream_fleet_triage` for each engine."""
    versions_df = spark.read.schema(DECISIONS_SCHEMA).parquet(
        *list_committed_versions(spark, table_dir)
    )
    return last_decisions(versions_df).drop("batch_id")


def stream_fleet_triage(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    model_dir: str | None = None,
    keep_readings: int = CONTEXT_LENGTH,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> DataFrame:
    """Rescore engines with updated readings and upsert one decision per engine into `decisions`.

    Engines are scored and diagnosed from their summaries in the state store, so no micro-batch scans full histories.
    Each summary retains enough readings for the longest model context, and at least `keep_readings`, so the
    job can later be resumed with models whose context length is up to that size.
    """
    ensure_checkpoint_dir(spark)
    decisions_dir = f"{output_dir}/decisions"
    model_checkpoints_df = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )
    models = select_serving_models(model_checkpoints_df)
    lookback = get_max_context_length(models)
    retention_count = max(keep_readings, lookback, MAX_RECENT)
    retention_error = raise_error(
        f"the stream has kept fewer than {lookback} readings; start it anew in another folder"
    )
    latest_readings = when(
        size("latest") >= least("readings", lit(lookback)), col("latest")
    ).otherwise(retention_error)

    def triage_batch(batch_df: DataFrame, batch_id: int) -> None:
        summaries_df = open_summaries(
            batch_df.select(*SERVICE_ENGINE_KEY, array("summary").alias("parts")),
            retention_count,
        ).checkpoint()
        scores_df = score_latest_windows(
            summaries_df.select(*SERVICE_ENGINE_KEY, inline(latest_readings)), models
        )
        decisions_df = (
            assess_summaries(summaries_df, scores_df, SERVICE_ENGINE_KEY, threshold)
            .withColumn("risk_band", risk_band(col("predicted_rul"), threshold))
            .select(
                *SERVICE_ENGINE_KEY,
                *DECISION_COLUMNS,
                lit(batch_id).cast("bigint").alias("batch_id"),
            )
        )
        decisions_df.write.mode("overwrite").parquet(
            f"{decisions_dir}/version={batch_id}"
        )
        compact_versions(spark, decisions_dir, last_decisions)

    reader = spark.readStream.schema(TELEMETRY_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    (
        track_engine_summaries(
            reader.parquet(source_dir).filter(col("split") == "test"), retention_count
        )
        .writeStream.foreachBatch(triage_batch)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(processingTime=interval, availableNow=None if interval else True)
        .start()
        .awaitTermination()
    )
    return read_decisions(spark, decisions_dir)
