"""Jobs that parse, audit, preprocess and score the text files delivered by test sites.

For each dataset, a delivery ("drop") contains `train_<dataset>.txt` and `test_<dataset>.txt`, with 26
whitespace-separated numbers per line (unit, cycle, 24 channels), and `RUL_<dataset>.txt`, whose n-th
line is the true remaining useful life (RUL) of test unit n. The `raw_lines` table has one row per line.
"""

import logging
import math
import re
from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    substring_index,
    url_decode,
    when,
)

from wearline.operators.histories import (
    assign_roles,
    segment_histories,
    summarize_history_blocks,
    add_rul_labels,
)
from wearline.operators.scoring import (
    get_max_context_length,
    score_windows,
    select_serving_models,
)
from wearline.operators.skew import add_row_numbers
from wearline.plans.accuracy import summarize_errors
from wearline.schema import (
    CHANNEL_COLUMNS,
    CYCLE_COLUMN,
    DATASETS,
    ENGINE_KEY,
    READING_KEY,
    SEED,
)
from wearline.sources.storage import ensure_checkpoint_dir, list_paths, new_scratch_dir

logger = logging.getLogger(__name__)

FILE_KEY = ["drop_id", "dataset", "source"]
PARSED_COLUMNS = ["status", "line_text", "unit_nr", CYCLE_COLUMN, "channels"]
# Unit numbers restart at 1 in every delivery, so the engine key must include the drop ID.
DELIVERED_ENGINE_KEY = ["drop_id", *ENGINE_KEY]
UNITS_PER_DROP = 1_000_000_000

# Possessive quantifiers keep matching linear on very long lines. Character classes are ASCII only.
INTEGER_PATTERN = r"\d{1,18}+"
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
SENSOR_LINE_PATTERN = rf"\A\s*+{INTEGER_PATTERN}\s++{INTEGER_PATTERN}(?:\s++{DECIMAL_PATTERN}){{{len(CHANNEL_COLUMNS)}}}\s*+\z"
LABEL_LINE_PATTERN = r"\A\s*+(\d{1,9}+)\s*+\z"
# Matches [<drop id>/]<name>.txt, which may be a directory of part files. Directories may be Hive-style (column=value).
DELIVERY_PATH_PATTERN = (
    r"(?:/(?:drop_id=)?(-?\d+))?/(?:file_name=)?([^/]+\.txt)(?:/.+)?\z"
)


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `<input_dir>/<drop id>/<name>.txt` into `drop_id`, `file_name`, `line_no` and `PARSED_COLUMNS`.

    Files directly under `input_dir` belong to drop 0. A very large file may instead be a directory of
    part files ordered by name. Input splits are read in parallel; `line_no` is the position within the
    split plus the line count of all preceding splits. Lines are parsed on read and checkpointed once.
    """
    ensure_checkpoint_dir(spark)
    lines = (
        spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
        .select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
        .transform(parse_fields)
        .checkpoint()
    )

    path_pattern = (
        re.escape(urlsplit(list_paths(spark, input_dir)[0]).path)
        + DELIVERY_PATH_PATTERN
    )
    decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
    cumulative_window = Window.partitionBy("drop_id", "file_name").orderBy(
        "path", "split_start"
    )
    splits = (
        lines.groupBy("path", "split_start")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "drop_id",
            coalesce(
                regexp_extract(decoded_path, path_pattern, 1).try_cast("bigint"), lit(0)
            ),
        )
        .withColumn("file_name", regexp_extract(decoded_path, path_pattern, 2))
        .where(col("file_name") != "")
        .withColumn("last_line", F.sum("lines").over(cumulative_window))
    )
    # Materialize the split metadata so Spark knows its size and can broadcast it if it is small enough.
    splits_dir = new_scratch_dir(spark)
    splits.write.parquet(splits_dir)

    line_no = col("last_line") - (col("last_serial") - col("serial"))
    return lines.join(
        spark.read.schema(splits.schema).parquet(splits_dir), ["path", "split_start"]
    ).select("drop_id", "file_name", line_no.alias("line_no"), *PARSED_COLUMNS)


def parse_fields(lines: DataFrame) -> DataFrame:
    """Parse and validate `line_text` as a sensor line, setting `status` to 'ok', 'field_count' or 'bad_value'.

    Valid lines get `unit_nr`, `time_in_cycles` and `channels`; only rejected lines keep their
    text. Malformed lines never fail the job.
    """
    tokens = regexp_extract_all("line_text", lit(r"\S+"), 0)
    is_well_formed = col("line_text").rlike(SENSOR_LINE_PATTERN)
    channel_values = when(
        is_well_formed,
        F.slice("tokens", 3, len(CHANNEL_COLUMNS)).try_cast("array<double>"),
    )
    status = (
        when(size("tokens") != 2 + len(CHANNEL_COLUMNS), "field_count")
        .when(
            (array_min("numbers") > -math.inf) & (array_max("numbers") < math.inf), "ok"
        )
        .otherwise("bad_value")
    )
    is_valid = col("status") == "ok"
    return (
        # Exploding a single-element array stops Spark from inlining these expensive expressions into later filters.
        lines.withColumn("tokens", explode(array(tokens)))
        .withColumn("numbers", explode(array(channel_values)))
        .withColumn("status", status)
        .select(
            *lines.drop("line_text").columns,
            "status",
            when(~is_valid, col("line_text")).alias("line_text"),
            when(is_valid, get("tokens", 0).try_cast("bigint")).alias("unit_nr"),
            when(is_valid, get("tokens", 1).try_cast("bigint")).alias(CYCLE_COLUMN),
            when(is_valid, col("numbers")).alias("channels"),
        )
    )


def filter_non_blank_lines(lines: DataFrame, *sources: str) -> DataFrame:
    """Return the non-blank lines (raw or parsed) from the given sources, adding `dataset` and `source`."""
    file_names = [
        f"{source}_{dataset}.txt" for source in sources for dataset in DATASETS
    ]
    is_non_blank = col("line_text").rlike(r"\S")
    if "status" in lines.columns:
        is_non_blank |= col("status") == "ok"
    return lines.where(col("file_name").isin(file_names) & is_non_blank).withColumns(
        {
            "dataset": regexp_extract("file_name", r"_(.+)\.txt", 1),
            "source": substring_index("file_name", "_", 1),
        }
    )


def parse_sensor_lines(raw_lines: DataFrame) -> DataFrame:
    """Apply `parse_fields` to the non-blank lines of the train and test files."""
    return parse_fields(filter_non_blank_lines(raw_lines, "train", "test")).select(
        *FILE_KEY, "file_name", "line_no", *PARSED_COLUMNS
    )


def parse_label_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse the RUL label files into `unit_nr` and `rul`.

    Blank lines are skipped when numbering units. A malformed line gets a null `rul` but keeps its
    position, so later unit numbers do not shift.
    """
    rul = regexp_extract("line_text", LABEL_LINE_PATTERN, 1).try_cast("int")
    labels = filter_non_blank_lines(raw_lines, "RUL").select(
        "drop_id", "dataset", "line_no", rul.alias("rul")
    )
    numbered_labels = add_row_numbers(
        labels, ["drop_id", "dataset"], ["line_no"], slice_by=shiftright("line_no", 13)
    )
    return numbered_labels.select(
        "drop_id", "dataset", col("position").alias("unit_nr"), "line_no", "rul"
    )


def deduplicate_delivered_readings(parsed_lines: DataFrame) -> DataFrame:
    """Keep the valid reading with the highest `line_no` per drop, engine and cycle, renaming `source` to `split`."""
    return (
        parsed_lines.where(col("status") == "ok")
        .groupBy(
            CYCLE_COLUMN, "unit_nr", "drop_id", "dataset", col("source").alias("split")
        )
        .agg(max_by("channels", "line_no").alias("channels"))
    )


def parse_telemetry_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered sensor files into typed rows, with any rejection reason in `status`."""
    raw_lines = spark.read.parquet(f"{data_dir}/raw_lines.parquet")
    return parse_sensor_lines(raw_lines).select(
        *FILE_KEY, "line_no", "status", "unit_nr", CYCLE_COLUMN, "channels"
    )


def parse_rul_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered RUL label files, using each line's position as the unit number."""
    raw_lines = spark.read.parquet(f"{data_dir}/raw_lines.parquet")
    return parse_label_lines(raw_lines)


def raw_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivery has all its files and a label for every test engine."""
    raw_lines = spark.read.parquet(f"{data_dir}/raw_lines.parquet")
    sensor_lines = parse_sensor_lines(raw_lines).select(*FILE_KEY, "status", "unit_nr")
    label_lines = (
        parse_label_lines(raw_lines).withColumn("source", lit("RUL")).drop("line_no")
    )

    sources = ["RUL", "test", "train"]
    is_valid = col("status") == "ok"
    unit_stats = (
        sensor_lines.unionByName(label_lines, allowMissingColumns=True)
        .groupBy("drop_id", "dataset", "unit_nr")
        .agg(
            count_if(is_valid).alias("accepted"),
            count_if(~is_valid).alias("rejected"),
            bool_or((col("source") == "test") & is_valid).alias("is_test_engine"),
            bool_or(col("rul").isNotNull()).alias("labelled"),
            *[
                bool_or(col("source") == source).alias(f"in_{source}")
                for source in sources
            ],
        )
    )

    missing_files = array_compact(
        array(*[when(~bool_or(f"in_{source}"), source) for source in sources])
    )
    return (
        unit_stats.groupBy("drop_id", "dataset")
        .agg(
            missing_files.alias("missing_files"),
            F.sum("accepted").alias("accepted_lines"),
            F.sum("rejected").alias("rejected_lines"),
            count_if("is_test_engine").alias("test_engines"),
            count_if(col("is_test_engine") & ~col("labelled")).alias(
                "unlabelled_engines"
            ),
            count_if(col("in_RUL") & ~col("is_test_engine")).alias("surplus_labels"),
        )
        .withColumn(
            "ready", (size("missing_files") == 0) & (col("unlabelled_engines") == 0)
        )
    )


def preprocess_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str, seed: int = SEED
) -> DataFrame:
    """Build labelled train, validation and test tables from a directory of deliveries.

    Writes `processed` (partitioned by dataset and split, one column per channel) and `quarantine`
    (rejected lines with their file and reason). A rerun overwrites both, even after an interrupted run.
    """
    lines = read_deliveries(spark, input_dir)
    sensor_lines = filter_non_blank_lines(lines, "train", "test")
    rejected_lines = sensor_lines.where(col("status") != "ok").select(
        *FILE_KEY, "file_name", "line_no", "line_text", col("status").alias("reason")
    )
    rejected_lines.write.mode("overwrite").parquet(f"{output_dir}/quarantine")

    readings = deduplicate_delivered_readings(sensor_lines)
    blocks = assign_roles(
        summarize_history_blocks(readings, DELIVERED_ENGINE_KEY),
        DELIVERED_ENGINE_KEY,
        seed,
    )
    processed_readings = add_rul_labels(
        readings, blocks, parse_label_lines(lines), DELIVERED_ENGINE_KEY
    ).select(
        "drop_id",
        "dataset",
        col("split").alias("source"),
        col("role").alias("split"),
        "unit_nr",
        CYCLE_COLUMN,
        *[
            col("channels")[index].alias(name)
            for index, name in enumerate(CHANNEL_COLUMNS)
        ],
        "rul",
        "rul_capped",
    )
    processed_readings.write.mode("overwrite").partitionBy("dataset", "split").parquet(
        f"{output_dir}/processed"
    )

    saved_readings = spark.read.schema(processed_readings.schema).parquet(
        f"{output_dir}/processed"
    )
    row_counts = (
        saved_readings.groupBy("dataset", "split")
        .count()
        .toPandas()
        .sort_values(["dataset", "split"])
    )
    logger.info("Processed rows\n%s", row_counts.to_string(index=False))
    return saved_readings.select(
        *FILE_KEY,
        "unit_nr",
        CYCLE_COLUMN,
        "split",
        array(*CHANNEL_COLUMNS).alias("channels"),
        "rul",
        "rul_capped",
    )


def import_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Ingest a directory of deliveries into the `telemetry` and `rul_sidecar` tables for downstream jobs.

    Unit numbers are offset by `drop_id * UNITS_PER_DROP` to be unique across deliveries; drop 0 is unchanged.
    Rejected lines go to `quarantine`. Returns the telemetry, with `received_at` set to `run_time` (UTC).
    """
    lines = read_deliveries(spark, input_dir)
    sensor_lines = filter_non_blank_lines(lines, "train", "test")
    rejected_lines = sensor_lines.where(col("status") != "ok").select(
        *FILE_KEY, "file_name", "line_no", "line_text", col("status").alias("reason")
    )
    rejected_lines.write.mode("overwrite").parquet(f"{output_dir}/quarantine")

    unit_limit_error = raise_error(
        f"a delivery can hold at most {UNITS_PER_DROP - 1} units"
    )
    unit_nr = col("unit_nr")
    global_unit_nr = when(
        unit_nr < UNITS_PER_DROP, col("drop_id") * UNITS_PER_DROP + unit_nr
    ).otherwise(unit_limit_error)
    sidecar = parse_label_lines(lines).select(
        global_unit_nr.alias("unit_nr"), "dataset", "rul"
    )
    sidecar.write.mode("overwrite").parquet(f"{output_dir}/rul_sidecar.parquet")

    # Reading IDs are offset by the run time in epoch nanoseconds, so a corrected delivery supersedes an earlier import.
    received_at = (run_time or datetime.now(UTC)).replace(tzinfo=None)
    id_offset = (received_at - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000
    readings = deduplicate_delivered_readings(sensor_lines).withColumns(
        {"unit_nr": global_unit_nr, "first_id": lit(id_offset)}
    )
    telemetry = (
        add_row_numbers(readings, ["first_id"], READING_KEY)
        .withColumn("reading_id", col("first_id") + col("position"))
        .select(
            "reading_id",
            lit(received_at.isoformat()).cast("timestamp_ntz").alias("received_at"),
            *READING_KEY,
            *[
                col("channels")[index].alias(name)
                for index, name in enumerate(CHANNEL_COLUMNS)
            ],
        )
    )
    telemetry.write.mode("overwrite").partitionBy("dataset", "split").parquet(
        f"{output_dir}/telemetry.parquet"
    )
    return spark.read.schema(telemetry.schema).parquet(
        f"{output_dir}/telemetry.parquet"
    )


def score_raw_drops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Parse, label and score the delivered test engines, and summarize the errors per delivery and dataset.

    Writes the per-window `predictions` (partitioned by dataset) and the `summary`, both as CSV.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_scratch_dir(spark)
    raw_lines = spark.read.parquet(f"{data_dir}/raw_lines.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )

    test_lines = raw_lines.where(col("file_name").startswith("test_"))
    readings = deduplicate_delivered_readings(
        parse_sensor_lines(test_lines)
    ).checkpoint()
    models = select_serving_models(checkpoints)
    segments, blocks = segment_histories(
        readings, get_max_context_length(models) - 1, DELIVERED_ENGINE_KEY
    )
    labelled_segments = add_rul_labels(
        segments, blocks, parse_label_lines(raw_lines), DELIVERED_ENGINE_KEY
    )
    predictions = (
        score_windows(labelled_segments, models, DELIVERED_ENGINE_KEY)
        .withColumnRenamed("unit_nr", "unit_number")
        .drop("split")
        .checkpoint()
    )
    predictions.write.mode("overwrite").partitionBy("dataset").csv(
        f"{output_dir}/predictions", header=True
    )

    labelled_predictions = predictions.where(col("actual_rul").isNotNull())
    summary = summarize_errors(
        labelled_predictions, ["drop_id", "dataset"], final_order=["cycle"]
    ).checkpoint()
    summary.write.mode("overwrite").csv(f"{output_dir}/summary", header=True)
    return summary
