"""Jobs that profile, clean, label and split the raw telemetry."""

import functools
import logging
import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    isnull,
    lit,
    max_by,
    nanvl,
    pmod,
    posexplode,
    row_number,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wearline.operators.histories import (
    BLOCK_BITS,
    assign_roles,
    clean_telemetry,
    select_complete_rows,
    segment_histories,
    drop_superseded,
    filter_by_engines,
    summarize_history_blocks,
    select_incomplete_rows,
    is_complete,
    add_rul_labels,
)
from wearline.operators.skew import add_row_numbers
from wearline.schema import (
    CHANNEL_COLUMNS,
    CONTEXT_LENGTH,
    CYCLE_COLUMN,
    ENGINE_KEY,
    READING_KEY,
    SEED,
    SETTING_COLUMNS,
)
from wearline.sources.buckets import read_buckets, write_buckets
from wearline.sources.storage import (
    ENGINE_BUCKETS,
    validate_csv_headers,
    compact_versions,
    engine_bucket,
    ensure_checkpoint_dir,
    find_csv_sets,
    list_paths,
    new_scratch_dir,
    next_version,
    read_by_engine,
    with_settings,
    write_by_engine,
)

logger = logging.getLogger(__name__)

FLEET_KEY = ["dataset", "split"]
# Number of sample rows and operating conditions that the profile logs per dataset.
SHOWN_ROWS, SHOWN_CONDITIONS = 3, 10
# 2^15 registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15

# The 28-column schema of a processed CSV file, and the filename pattern for single-file sets.
PROCESSED_TYPES = {
    "unit_nr": "bigint",
    CYCLE_COLUMN: "bigint",
    **dict.fromkeys(CHANNEL_COLUMNS, "double"),
    "RUL": "bigint",
    "RUL_capped": "bigint",
}
PROCESSED_FILE_PATTERN = r"(?P<split>[^_]+)_(?P<dataset>.+)_processed\.csv"
LABELS_SCHEMA = (
    "dataset string, split string, unit_nr bigint, time_in_cycles bigint, reading_id bigint, channels array<double>, "
    "rul bigint, rul_capped bigint, revision int"
)

# Target readings per sub-partition when a merge splits a bucket. Each is handled by one task and written as one file.
READINGS_PER_PART = 65_536
# Lets a join skip the shuffle when its inputs are partitioned by just one of the join keys.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Histories are stored as segments, bucketed and sorted to match the window operators' partitioning and ordering.
SEGMENT_KEY = [*reversed(ENGINE_KEY), "block"]
HISTORIES_SCHEMA = (
    "dataset string, split string, unit_nr bigint, time_in_cycles bigint, channels array<double>, rul bigint, "
    "rul_capped bigint, readings bigint, block bigint, lead_in boolean, rows_skipped bigint"
)
READINGS_PER_BUCKET = 2_000_000


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset and split before training, and log sample rows and operating conditions.

    Counts cover all raw rows, including duplicate and incomplete ones. Both null and NaN count as missing.
    """
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    setting_cols = [
        name
        for name in telemetry.columns
        if "setting" in name.lower() or "op" in name.lower()
    ]
    sensor_cols = [name for name in telemetry.columns if name.startswith("sensor_")]
    float_cols = [
        name for name, data_type in telemetry.dtypes if data_type in ("double", "float")
    ]
    without_nan = telemetry.withColumns(
        {name: nanvl(name, lit(None)) for name in float_cols}
    )

    rank = row_number().over(Window.partitionBy("dataset").orderBy("reading_id"))
    for row in (
        telemetry.withColumn("rank", rank)
        .filter(col("rank") <= SHOWN_ROWS)
        .toLocalIterator()
    ):
        logger.info("First rows: %s", row.asDict())
    first_conditions = (
        without_nan.select("dataset", *setting_cols)
        .distinct()
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("dataset").orderBy("dataset", *setting_cols)
            ),
        )
        .filter(col("rank") <= SHOWN_CONDITIONS)
        .orderBy("dataset", "rank")
    )
    for row in first_conditions.toLocalIterator():
        logger.info("Operating conditions: %s", row.asDict())

    missing_cells = sum(isnull(name).cast("int") for name in telemetry.columns)
    counts = without_nan.groupBy(*FLEET_KEY).agg(
        count("*").alias("row_count"),
        count_distinct("unit_nr").alias("engines"),
        F.sum(missing_cells).alias("missing_values"),
    )
    condition_counts = (
        without_nan.select(*FLEET_KEY, *setting_cols)
        .distinct()
        .groupBy(*FLEET_KEY)
        .count()
    )
    return counts.join(condition_counts, FLEET_KEY).select(
        *FLEET_KEY,
        "row_count",
        "engines",
        lit(setting_cols).alias("setting_columns"),
        lit(len(sensor_cols)).alias("sensor_columns"),
        col("count").alias("distinct_conditions"),
        "missing_values",
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per column, to find dead or flaky sensors.

    Most rows are complete and are only counted; just the incomplete ones are exploded into one row per column.
    """
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    columns = ["unit_nr", CYCLE_COLUMN, *CHANNEL_COLUMNS]
    invalid_counts = (
        telemetry.filter(~is_complete())
        .select(*FLEET_KEY, posexplode(array(*columns)).alias("index", "value"))
        .groupBy(*FLEET_KEY, "index")
        .agg(
            count_if(isnull("value")).alias("null_count"),
            count_if(isnan("value")).alias("nan_count"),
            count_if(F.abs("value") == math.inf).alias("infinite_count"),
        )
    )
    count_cols = ["null_count", "nan_count", "infinite_count"]
    missing_share = (col("null_count") + col("nan_count")) / col("row_count")
    return (
        telemetry.groupBy(*FLEET_KEY)
        .agg(count("*").alias("row_count"))
        .select("*", posexplode(lit(columns)).alias("index", "column_name"))
        .join(invalid_counts, [*FLEET_KEY, "index"], "left")
        .fillna(0, count_cols)
        .select(
            *FLEET_KEY,
            "column_name",
            "row_count",
            *count_cols,
            missing_share.alias("missing_share"),
        )
    )


def approx_operating_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct operating conditions and engines per dataset and split.

    HyperLogLog keeps this cheap at any scale: it needs one pass, and only the sketches are shuffled.
    """
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    # Adding 0.0 normalizes -0.0 to 0.0, so that equal values have the same hash.
    condition_hash = xxhash64(*[col(name) + 0.0 for name in SETTING_COLUMNS])
    return (
        telemetry.dropna(subset=SETTING_COLUMNS)
        .filter(greatest(*[F.abs(name) for name in SETTING_COLUMNS]) < math.inf)
        .groupBy(*FLEET_KEY)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(hll_sketch_agg(condition_hash, SKETCH_BITS)).alias(
                "conditions"
            ),
            hll_sketch_estimate(hll_sketch_agg("unit_nr", SKETCH_BITS)).alias(
                "engines"
            ),
        )
    )


def list_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every engine in the raw telemetry, numbered in order, with the cycle range and gaps of its clean history."""
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    engines = (
        telemetry.filter(col("unit_nr").isNotNull())
        .select(*ENGINE_KEY, when(is_complete(), col(CYCLE_COLUMN)).alias("cycle"))
        .groupBy(*ENGINE_KEY)
        .agg(
            count_distinct("cycle").alias("readings"),
            F.min("cycle").alias("first_cycle"),
            F.max("cycle").alias("latest_cycle"),
        )
    )
    return add_row_numbers(engines, FLEET_KEY, ["unit_nr"]).select(
        *ENGINE_KEY,
        col("position").alias("list_position"),
        "readings",
        "first_cycle",
        "latest_cycle",
        (col("latest_cycle") - col("first_cycle") + 1 - col("readings")).alias(
            "missing_cycles"
        ),
    )


def engine_history(
    spark: SparkSession, data_dir: str, dataset: str, units: Sequence[int]
) -> DataFrame:
    """Return the clean readings of the given engines in cycle order. The `dataset` argument is case-insensitive."""
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    engine_telemetry = telemetry.filter(
        (col("dataset") == dataset.upper()) & col("unit_nr").isin(list(units))
    )
    return clean_telemetry(engine_telemetry).orderBy(*READING_KEY)


def clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate to one complete reading per engine and cycle. Incomplete rows are written to `quarantine`."""
    output_dir = output_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    readings = clean_telemetry(telemetry)
    select_incomplete_rows(telemetry).write.mode("overwrite").parquet(
        f"{output_dir}/quarantine"
    )
    return readings


def store_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Clean, label, partition and sort the readings once, write them to `histories`, and read them back.

    Jobs given that directory as `histories_dir` get labels and windows of up to `length` readings
    directly from the scan, with no shuffle. Each run adds a version, which readers ignore until it is complete.
    """
    histories_dir = f"{output_dir or new_scratch_dir(spark)}/histories"
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")

    segments = add_rul_labels(
        *segment_histories(clean_telemetry(telemetry), lookback=length - 1), sidecar
    )
    n_buckets = max(
        math.ceil(telemetry.count() / READINGS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    version_dir = f"{histories_dir}/version={next_version(spark, histories_dir):06d}/length={length}"
    write_buckets(
        segments.to(StructType.fromDDL(HISTORIES_SCHEMA)),
        version_dir,
        n_buckets,
        SEGMENT_KEY,
        [CYCLE_COLUMN],
    )
    stored = read_histories(spark, histories_dir).filter(~col("lead_in"))
    return stored.select(*READING_KEY, "channels", "rul", "rul_capped")


def read_histories(
    spark: SparkSession, histories_dir: str, length: int = 1
) -> DataFrame:
    """Read the labelled segments of the latest complete version, which must support windows of `length` readings."""
    success_markers = list_paths(
        spark, f"{histories_dir}/version=*/length=*/buckets=*/_SUCCESS"
    )
    if not success_markers:
        raise FileNotFoundError(f"{histories_dir} holds no complete histories")
    latest_dir = success_markers[-1].removesuffix("/_SUCCESS")
    if length > (max_length := int(re.search(r"/length=(\d+)/[^/]+$", latest_dir)[1])):
        raise ValueError(
            f"the histories in {histories_dir} allow for windows of {max_length} readings, not {length}"
        )
    return read_buckets(
        spark, latest_dir, HISTORIES_SCHEMA, SEGMENT_KEY, [CYCLE_COLUMN]
    )


def rul_labels(
    spark: SparkSession, data_dir: str, histories_dir: str | None = None
) -> DataFrame:
    """Label every reading with its remaining useful life, both uncapped and capped."""
    if histories_dir:
        return (
            read_histories(spark, histories_dir)
            .filter(~col("lead_in"))
            .select(*READING_KEY, "rul", "rul_capped")
        )
    ensure_checkpoint_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")

    # Labelling takes two passes over just the keys. Checkpoint them so the 24 channels are read and validated once.
    readings = clean_telemetry(telemetry).select(*READING_KEY).checkpoint()
    return add_rul_labels(readings, summarize_history_blocks(readings), sidecar).select(
        *READING_KEY, "rul", "rul_capped"
    )


def engine_holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Assign each engine a role, holding out 20% of the training engines, and write `readings` partitioned by role."""
    output_dir = output_dir or new_scratch_dir(spark)
    readings = clean_telemetry(spark.read.parquet(f"{data_dir}/telemetry.parquet"))

    blocks = assign_roles(summarize_history_blocks(readings), seed=seed).checkpoint()
    readings_with_role = (
        readings.withColumn("block", shiftright(CYCLE_COLUMN, BLOCK_BITS))
        .join(blocks.hint("shuffle_hash"), [*ENGINE_KEY, "block"])
        .select(*readings.columns, "role")
    )
    readings_with_role.write.mode("overwrite").partitionBy("role").parquet(
        f"{output_dir}/readings"
    )
    return blocks.select(*ENGINE_KEY, "role", "readings").distinct()


def read_processed(
    spark: SparkSession,
    processed_dir: str,
    sets: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Read the processed CSV sets for the given (dataset, split) pairs as labelled readings. Defaults to all sets.

    Raises an error naming the requested sets that are missing or the files that lack required columns.
    """
    csv_paths = find_csv_sets(spark, processed_dir, FLEET_KEY, PROCESSED_FILE_PATTERN)
    requested_sets = list(csv_paths if sets is None else sets)
    missing_sets = sorted(
        "/".join(pair) for pair in requested_sets if pair not in csv_paths
    )
    if missing_sets:
        raise FileNotFoundError(
            f"processed sets missing from {processed_dir}: {', '.join(missing_sets)}"
        )
    headers = validate_csv_headers(
        spark, [csv_paths[pair] for pair in requested_sets], list(PROCESSED_TYPES)
    )

    dfs = []
    for dataset, split in requested_sets:
        path = csv_paths[dataset, split]
        columns = headers.get(path, PROCESSED_TYPES)
        schema = ", ".join(
            f"`{name}` {PROCESSED_TYPES.get(name, 'string')}" for name in columns
        )
        df = spark.read.csv(path, schema, header=True, mode="FAILFAST", escape='"')
        dfs.append(
            df.select(
                lit(dataset).alias("dataset"),
                lit(split).alias("split"),
                *PROCESSED_TYPES,
            )
        )
    if not dfs:
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in PROCESSED_TYPES.items()
        )
        dfs.append(
            spark.createDataFrame([], f"dataset string, split string, {columns_ddl}")
        )
    return functools.reduce(DataFrame.unionByName, dfs).select(
        *READING_KEY,
        array(*CHANNEL_COLUMNS).alias("channels"),
        col("RUL").alias("rul"),
        col("RUL_capped").alias("rul_capped"),
    )


def processed_csv_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str] | None = None,
) -> DataFrame:
    """Write the labelled readings as CSV sets under `processed`, and read all sets back as one table.

    The output is partitioned by dataset and split. Dynamic partition overwrite replaces only the sets being written.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")
    if datasets:
        telemetry = telemetry.filter(col("dataset").isin(*datasets))

    readings = clean_telemetry(telemetry)
    processed = add_rul_labels(
        readings, summarize_history_blocks(readings), sidecar
    ).select(
        *READING_KEY,
        *[
            col("channels")[index].alias(name)
            for index, name in enumerate(CHANNEL_COLUMNS)
        ],
        col("rul").alias("RUL"),
        col("rul_capped").alias("RUL_capped"),
    )
    (
        processed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*FLEET_KEY)
        .csv(f"{output_dir}/processed", header=True)
    )
    return read_processed(spark, f"{output_dir}/processed")


def latest_revisions(labelled: DataFrame) -> DataFrame:
    """Return the latest revision of each reading across all versions of the labelled table."""
    value_cols = ["reading_id", "channels", "rul", "rul_capped", "revision"]
    latest = labelled.groupBy(*reversed(READING_KEY)).agg(
        *[max_by(name, "revision").alias(name) for name in value_cols]
    )
    return latest.select(*READING_KEY, *value_cols)


def read_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the table of labelled readings, with one row per engine and cycle."""
    return latest_revisions(read_by_engine(spark, table_dir, LABELS_SCHEMA)).drop(
        "revision"
    )


def merge_labelled_batch(
    batch: DataFrame, sidecar: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert a telemetry batch into the table of labelled readings and return the updated table.

    A higher reading ID replaces a stored row, and a new last cycle relabels the engine's earlier rows.
    Only the buckets of the batch's engines are read, and only rows whose reading or label changes are
    written. The merge is idempotent and order-independent; an interrupted run leaves the table unchanged.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    revision = next_version(spark, table_dir)

    candidates = select_complete_rows(batch).withColumns(
        {"stored_rul": lit(None).cast("bigint"), "revision": lit(None).cast("int")}
    )
    if revision:
        engines = batch.select(*ENGINE_KEY).distinct().checkpoint()
        stored = read_by_engine(
            spark, table_dir, LABELS_SCHEMA, engines
        ).withColumnRenamed("rul", "stored_rul")
        candidates = candidates.unionByName(
            filter_by_engines(stored.drop("rul_capped"), engines)
        )

    # A single shuffle by bucket sub-partition is reused for deduplication, labelling and the write.
    blocks = summarize_history_blocks(candidates).checkpoint()
    is_first_block = col("block") == shiftright("first_cycle", BLOCK_BITS)
    total_readings = (
        blocks.filter(is_first_block).agg(F.sum("readings")).first()[0] or 1
    )
    partitions_per_bucket = math.ceil(
        total_readings / READINGS_PER_PART / ENGINE_BUCKETS
    )
    partition_key = engine_bucket() + ENGINE_BUCKETS * pmod(
        xxhash64(*ENGINE_KEY, "block"), lit(partitions_per_bucket)
    )
    partitioned = (
        candidates.withColumn("block", shiftright(CYCLE_COLUMN, BLOCK_BITS))
        .withColumn("part", partition_key)
        .repartition("part")
    )
    # Break reading ID ties in favor of the stored row; its incoming duplicate has a null revision.
    readings = drop_superseded(
        partitioned, ties=[desc_nulls_last("revision")], together=["part"]
    )
    changed = (
        add_rul_labels(
            readings,
            blocks.withColumn("part", partition_key),
            sidecar,
            together=["part"],
        )
        .filter(col("revision").isNull() | ~col("rul").eqNullSafe(col("stored_rul")))
        .select(
            *READING_KEY,
            "reading_id",
            "channels",
            "rul",
            "rul_capped",
            lit(revision).alias("revision"),
        )
    )
    with with_settings(spark, COPARTITIONED_JOIN_CONF):
        write_by_engine(changed, f"{table_dir}/version={revision}", rebalance=False)
    compact_versions(spark, table_dir, latest_revisions, LABELS_SCHEMA)
    return read_labels(spark, table_dir)


def update_labels(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Merge the telemetry in `data_dir` into the `labelled` table as one batch, and return the updated table."""
    batch = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")
    return merge_labelled_batch(batch, sidecar, f"{output_dir}/labelled")
