"""Accuracy reports for past inference runs. Error is predicted minus actual remaining useful life (RUL)."""

import functools
import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rint,
    sqrt,
    struct,
    when,
)

from wearline.functions.numeric import asymmetric_penalty, smooth_l1
from wearline.operators.skew import add_row_numbers
from wearline.schema import ALERT_THRESHOLD, NoDataError, require_columns
from wearline.sources.storage import (
    validate_csv_headers,
    ensure_checkpoint_dir,
    find_csv_sets,
)

logger = logging.getLogger(__name__)

# Prediction file schema; `row_no` and `operating_regime` are optional.
PREDICTION_TYPES = {
    "row_no": "bigint",
    "unit_number": "bigint",
    "cycle": "bigint",
    "operating_regime": "int",
    "predicted_rul": "double",
    "actual_rul": "double",
}
REQUIRED_COLUMNS = ["unit_number", "cycle", "predicted_rul", "actual_rul"]
PREDICTION_FILE_PATTERN = r"predictions_(?P<dataset>.+)\.csv"

ERROR_QUANTILES = {"error_p05": 0.05, "error_p50": 0.5, "error_p95": 0.95}
BINS_PER_SLICE = 8192


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a non-null unit and cycle and a finite prediction and label, and add `error`."""
    require_columns(predictions.columns, REQUIRED_COLUMNS, "predictions")
    return (
        predictions.filter(col("unit_number").isNotNull() & col("cycle").isNotNull())
        .filter((F.abs("predicted_rul") < math.inf) & (F.abs("actual_rul") < math.inf))
        .withColumn("error", col("predicted_rul") - col("actual_rul"))
    )


def bin_start(col_name: str, width: int) -> Column:
    """Return the lower edge of each value's bin. Unlike `floor`, this supports the full range of doubles."""
    scaled = col(col_name) / width
    return width * (rint(scaled) - (rint(scaled) > scaled).cast("int"))


def summarize_errors(
    predictions: DataFrame, group_cols: Sequence[str], final_order: Sequence[str]
) -> DataFrame:
    """Compute MAE, RMSE and asymmetric score over all windows and over each engine's final window, in one pass."""
    error = col("predicted_rul") - col("actual_rul")
    engine_errors = predictions.groupBy("unit_number", *group_cols).agg(
        count("*").alias("engine_windows"),
        F.sum(F.abs(error)).alias("absolute"),
        F.sum(error * error).alias("squared"),
        F.sum(asymmetric_penalty(error)).alias("score"),
        max_by(error, struct(*final_order)).alias("final_error"),
    )
    final_error = col("final_error")
    return engine_errors.groupBy(*group_cols).agg(
        F.sum("engine_windows").alias("windows"),
        count("*").alias("engines"),
        (F.sum("absolute") / F.sum("engine_windows")).alias("window_mae"),
        sqrt(F.sum("squared") / F.sum("engine_windows")).alias("window_rmse"),
        F.sum("score").alias("window_score"),
        avg(F.abs(final_error)).alias("final_mae"),
        sqrt(avg(final_error * final_error)).alias("final_rmse"),
        F.sum(asymmetric_penalty(final_error)).alias("final_score"),
    )


def read_predictions(
    spark: SparkSession, predictions_dir: str, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV prediction files for the given datasets (default: all), skipping datasets with no files.

    `file_order` captures the stored row order within a dataset, as a fallback for files without `row_no`.
    """
    csv_sets = find_csv_sets(
        spark, predictions_dir, ["dataset"], PREDICTION_FILE_PATTERN
    )
    dataset_by_path = {
        path: dataset
        for (dataset,), path in csv_sets.items()
        if not datasets or dataset in datasets
    }
    for dataset in sorted(set(datasets or []) - set(dataset_by_path.values())):
        logger.warning(
            "no prediction files for %s in %s; skipped", dataset, predictions_dir
        )

    dfs = []
    for path, header in validate_csv_headers(
        spark, list(dataset_by_path), REQUIRED_COLUMNS
    ).items():
        schema = ", ".join(
            f"`{name}` {PREDICTION_TYPES.get(name, 'string')}" for name in header
        )
        prediction_cols = [
            col(name) if name in header else lit(None).cast(data_type).alias(name)
            for name, data_type in PREDICTION_TYPES.items()
        ]
        file_order = struct(
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        df = spark.read.csv(path, schema, header=True, mode="FAILFAST", escape='"')
        dfs.append(
            df.select(
                lit(dataset_by_path[path]).alias("dataset"),
                *prediction_cols,
                file_order.alias("file_order"),
            )
        )
    if not dfs:
        raise NoDataError(f"no prediction file was found in {predictions_dir}")
    return functools.reduce(DataFrame.unionByName, dfs)


def summarize_prediction_files(
    spark: SparkSession,
    predictions_dir: str,
    output_dir: str,
    datasets: Sequence[str] | None = None,
) -> DataFrame:
    """Summarize errors in CSV prediction files per dataset, over all windows and over each engine's final window.

    An engine's final window is the one with the highest cycle; for duplicate cycles, the later row is used.
    The `summary` is written as CSV at full precision and logged with two decimals.
    """
    ensure_checkpoint_dir(spark)
    predictions = filter_valid_predictions(
        read_predictions(spark, predictions_dir, datasets)
    )
    summary = summarize_errors(
        predictions, ["dataset"], final_order=["cycle", "row_no", "file_order"]
    ).checkpoint()

    if summary.isEmpty():
        raise NoDataError(f"no valid prediction row was found in {predictions_dir}")
    for row in summary.toLocalIterator():
        formatted_values = (
            f"{value:.2f}" if isinstance(value, float) else value for value in row
        )
        logger.info(
            "Remaining-life errors: %s",
            " | ".join(map("{} {}".format, summary.columns, formatted_values)),
        )
    summary.write.mode("overwrite").csv(f"{output_dir}/summary", header=True)
    return summary


def import_predictions(
    spark: SparkSession, predictions_dir: str, output_dir: str
) -> DataFrame:
    """Load CSV prediction files into the `predictions` Parquet table used by the other reports."""
    raw_predictions = read_predictions(spark, predictions_dir)
    numbered = add_row_numbers(
        raw_predictions, ["dataset"], ["row_no", "file_order"]
    ).withColumn("row_no", col("position"))
    numbered.select("dataset", *PREDICTION_TYPES).write.mode("overwrite").parquet(
        f"{output_dir}/predictions.parquet"
    )
    return spark.read.parquet(f"{output_dir}/predictions.parquet")


def prediction_plot_data(
    spark: SparkSession, data_dir: str, cell: int = 5
) -> DataFrame:
    """Aggregate predictions for a plot of predicted versus actual RUL.

    Returns the point count per grid cell, along with each dataset's axis limit, MAE and RMSE.
    """
    predictions = filter_valid_predictions(
        spark.read.parquet(f"{data_dir}/predictions.parquet")
    )
    cell_counts = predictions.groupBy(
        "dataset",
        bin_start("actual_rul", cell).alias("actual_from"),
        bin_start("predicted_rul", cell).alias("predicted_from"),
    ).agg(count("*").alias("points"))
    dataset_stats = predictions.groupBy("dataset").agg(
        F.max(greatest("actual_rul", "predicted_rul")).alias("axis_max"),
        avg(F.abs("error")).alias("mae"),
        sqrt(avg(col("error") ** 2)).alias("rmse"),
    )
    return cell_counts.join(dataset_stats, "dataset")


def engine_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's error metrics and final window, to show where the model performs worst."""
    predictions = filter_valid_predictions(
        spark.read.parquet(f"{data_dir}/predictions.parquet")
    )
    window_struct = struct(
        col("cycle").alias("final_cycle"),
        col("predicted_rul").alias("final_predicted"),
        col("actual_rul").alias("final_actual"),
    )
    return (
        predictions.groupBy("unit_number", "dataset")
        .agg(
            count("*").alias("windows"),
            avg("error").alias("mean_error"),
            avg(F.abs("error")).alias("mae"),
            sqrt(avg(col("error") ** 2)).alias("rmse"),
            avg(smooth_l1(col("error"))).alias("loss"),
            max_by(window_struct, struct("cycle", "row_no")).alias("final"),
        )
        .select(
            "dataset",
            "unit_number",
            "windows",
            "mean_error",
            "mae",
            "rmse",
            "loss",
            "final.*",
        )
    )


def error_histogram(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Compute the error histogram per dataset, with each bin's count, share and cumulative share.

    Outliers are not clipped, so the number of bins is unbounded. The running total is therefore computed
    within slices of the error range, and only the slice totals are accumulated across the whole dataset.
    """
    predictions = filter_valid_predictions(
        spark.read.parquet(f"{data_dir}/predictions.parquet")
    )
    bins = (
        predictions.groupBy("dataset", bin_start("error", width).alias("error_from"))
        .agg(count("*").alias("windows"))
        .withColumn("slice", bin_start("error_from", width * BINS_PER_SLICE))
    )
    dataset_window = Window.partitionBy("dataset")
    slice_totals = (
        bins.groupBy("dataset", "slice")
        .agg(F.sum("windows").alias("in_slice"))
        .withColumn(
            "before_slice",
            F.sum("in_slice").over(dataset_window.orderBy("slice")) - col("in_slice"),
        )
        .withColumn("in_dataset", F.sum("in_slice").over(dataset_window))
    )
    slice_running_total = F.sum("windows").over(
        Window.partitionBy("dataset", "slice").orderBy("error_from")
    )
    return bins.join(slice_totals, ["dataset", "slice"]).select(
        "dataset",
        "error_from",
        "windows",
        (col("windows") / col("in_dataset")).alias("share"),
        ((col("before_slice") + slice_running_total) / col("in_dataset")).alias(
            "cumulative_share"
        ),
    )


def error_quantile_bands(
    spark: SparkSession, data_dir: str, width: int = 10
) -> DataFrame:
    """Compute uncertainty bands as exact, linearly interpolated error quantiles per predicted RUL bin.

    Spark's `percentile` holds a whole group in one task's memory. This instead ranks the errors with a
    distributed sort and aggregates only the two values adjacent to each quantile.
    """
    predictions = filter_valid_predictions(
        spark.read.parquet(f"{data_dir}/predictions.parquet")
    )
    binned = predictions.select(
        "dataset",
        bin_start("predicted_rul", width).alias("predicted_from"),
        "error",
        "row_no",
    )
    ranked = add_row_numbers(binned, ["dataset", "predicted_from"], ["error", "row_no"])

    def interpolate_quantile(level: float) -> Column:
        rank = level * (col("group_size") - 1)
        lower = F.max(when(col("position") - 1 == floor(rank), col("error")))
        upper = F.max(when(col("position") - 1 == ceil(rank), col("error")))
        return when(lower == upper, lower).otherwise(
            lower + (rank - floor(rank)) * (upper - lower)
        )

    return (
        ranked.groupBy("dataset", "predicted_from", "group_size")
        .agg(
            *[
                interpolate_quantile(level).alias(name)
                for name, level in ERROR_QUANTILES.items()
            ]
        )
        .withColumnRenamed("group_size", "windows")
    )


def alert_lead_time(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Backtest alerts by comparing when each engine's predicted and actual RUL first fell below `threshold`."""
    predictions = filter_valid_predictions(
        spark.read.parquet(f"{data_dir}/predictions.parquet")
    )
    deduplicated = predictions.groupBy("dataset", "unit_number", "cycle").agg(
        max_by("predicted_rul", "row_no").alias("predicted_rul"),
        max_by("actual_rul", "row_no").alias("actual_rul"),
    )
    alerting_cycle = when(col("predicted_rul") < threshold, col("cycle"))
    outcome = (
        when(col("lead_cycles") >= 0, "in_time")
        .when(col("lead_cycles") < 0, "late")
        .when(col("due_cycle").isNotNull(), "missed")
        .when(col("alert_cycle").isNotNull(), "unconfirmed")
        .otherwise("quiet")
    )
    return (
        deduplicated.groupBy("dataset", "unit_number")
        .agg(
            F.min(alerting_cycle).alias("alert_cycle"),
            min_by("actual_rul", alerting_cycle).alias("rul_at_alert"),
            F.min(when(col("actual_rul") < threshold, col("cycle"))).alias("due_cycle"),
        )
        .withColumn("lead_cycles", col("due_cycle") - col("alert_cycle"))
        .withColumn("outcome", outcome)
    )
