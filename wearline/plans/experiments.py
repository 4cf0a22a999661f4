"""Reports on the training run log. Duplicate entries are resolved by keeping the highest `entry_id`."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from wearline.operators.skew import add_row_numbers

RUN_KEY = ["dataset", "run_id"]
EPOCH_METRICS = ["train_loss", "val_loss", "val_mae", "val_rmse", "learning_rate"]
PATIENCE_CHOICES = (5, 25)
# Partition each run into slices of 8,192 epochs so that very long runs do not cause task skew.
EPOCH_SLICE_BITS = 13

# A run is degraded if its test MAE exceeds DEGRADATION_FACTOR times the median of the previous BASELINE_RUNS runs.
BASELINE_RUNS = 5
DEGRADATION_FACTOR = 1.1
DEGRADATION_MARGIN = 1e-9


def last_logged_value(entry_name: str) -> Column:
    """Return an aggregate expression for the latest value of `entry_name`, or null if it is missing or non-finite."""
    value = max_by(
        "entry_value", when(col("entry_name") == entry_name, col("entry_id"))
    )
    return when(F.abs(value) < math.inf, value).alias(entry_name)


def pivot_epoch_metrics(
    run_log: DataFrame, metrics: Sequence[str] = EPOCH_METRICS
) -> DataFrame:
    """Pivot the log to one row per run and epoch (1-based), with a column per metric.

    The minimum of the `candidate` struct identifies the lowest validation MAE, with ties broken by earliest epoch.
    """
    candidate = struct(
        col("val_mae").alias("best_val_mae"), col("epoch").alias("best_epoch")
    )
    return (
        run_log.filter(col("step").isNotNull() & col("entry_name").isin(*metrics))
        .groupBy(*RUN_KEY, (col("step").cast("bigint") + 1).alias("epoch"))
        .agg(*[last_logged_value(name) for name in metrics])
        .withColumn("candidate", when(col("val_mae").isNotNull(), candidate))
    )


def with_previous_best(epochs: DataFrame) -> DataFrame:
    """Add `earlier_best`, the minimum `candidate` over the run's preceding epochs, and an `improved` flag."""
    sliced_epochs = epochs.withColumn("slice", shiftright("epoch", EPOCH_SLICE_BITS))
    prior_slices_window = (
        Window.partitionBy(*RUN_KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_epochs_window = (
        Window.partitionBy(*RUN_KEY, "slice")
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_slices_best = sliced_epochs.groupBy(*RUN_KEY, "slice").agg(
        F.min(F.min("candidate")).over(prior_slices_window).alias("carried")
    )
    is_improvement = col("val_mae") < col("earlier_best.best_val_mae")
    return (
        sliced_epochs.join(prior_slices_best.hint("shuffle_hash"), [*RUN_KEY, "slice"])
        .withColumn(
            "earlier_best",
            least("carried", F.min("candidate").over(prior_epochs_window)),
        )
        .withColumn("improved", coalesce(is_improvement, col("val_mae").isNotNull()))
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for each run and epoch, with the running minimum of the validation MAE."""
    run_log = spark.read.parquet(f"{data_dir}/run_log.parquet")
    best_val_mae = least("val_mae", "earlier_best.best_val_mae")
    return with_previous_best(pivot_epoch_metrics(run_log)).select(
        *RUN_KEY,
        "epoch",
        *EPOCH_METRICS,
        best_val_mae.alias("best_val_mae"),
        "improved",
    )


def early_stopping_replay(
    spark: SparkSession, data_dir: str, patiences: Sequence[int] = PATIENCE_CHOICES
) -> DataFrame:
    """Simulate early stopping, returning the last and best epoch for each run and patience value.

    Non-improving epochs that share the same previous best epoch form a streak. A run stops in the
    first streak whose length reaches the patience, so no loop over the epochs is needed.
    """
    epochs = pivot_epoch_metrics(spark.read.parquet(f"{data_dir}/run_log.parquet"))

    streak_window = Window.partitionBy(*RUN_KEY, "earlier_best.best_epoch").orderBy(
        "epoch"
    )
    early_stops = (
        with_previous_best(epochs)
        .filter(~col("improved"))
        .withColumn("patience", row_number().over(streak_window))
        # The upper bound lets Spark truncate long streaks before the shuffle (window group limit).
        .filter((col("patience") <= max(patiences)) & col("patience").isin(*patiences))
        .groupBy(*RUN_KEY, "patience")
        .agg(
            F.min("epoch").alias("stop_epoch"),
            min_by("earlier_best", "epoch").alias("best_at_stop"),
        )
    )
    full_run_results = (
        epochs.groupBy(*RUN_KEY)
        .agg(F.max("epoch").alias("end_epoch"), F.min("candidate").alias("best_at_end"))
        .withColumn("patience", explode(lit(list(patiences))))
    )

    stopped_early = col("stop_epoch").isNotNull()
    best_candidate = when(stopped_early, col("best_at_stop")).otherwise(
        col("best_at_end")
    )
    return full_run_results.join(early_stops, [*RUN_KEY, "patience"], "left").select(
        *RUN_KEY,
        "patience",
        stopped_early.alias("stopped_early"),
        coalesce("stop_epoch", "end_epoch").alias("last_epoch"),
        best_candidate["best_epoch"].alias("best_epoch"),
        best_candidate["best_val_mae"].alias("best_val_mae"),
    )


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Summarize each run that logged hyperparameters or test metrics, adding its best epoch and a `finished` flag."""
    entry_names = ["context_length", "lr", "test_mae", "test_rmse"]
    logged_values = (
        run_log.filter(col("entry_name").isin(entry_names))
        .groupBy(*RUN_KEY)
        .agg(*[last_logged_value(name) for name in entry_names])
    )
    best_epochs = (
        pivot_epoch_metrics(run_log, ["val_mae"])
        .groupBy(*RUN_KEY)
        .agg(F.min("candidate").alias("best"))
    )
    is_finished = col("best_val_mae").isNotNull() & col("test_mae").isNotNull()
    return logged_values.join(
        best_epochs.select(*RUN_KEY, "best.*"), RUN_KEY, "left"
    ).withColumn("finished", is_finished)


def best_run_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each dataset's finished run with the lowest validation MAE. Test metrics do not affect the ranking."""
    runs = summarize_runs(spark.read.parquet(f"{data_dir}/run_log.parquet"))
    run_details = struct(
        "run_id",
        "best_epoch",
        "best_val_mae",
        "test_mae",
        "test_rmse",
        "context_length",
        "lr",
    )
    return (
        runs.filter(col("finished"))
        .groupBy("dataset")
        .agg(
            count("*").alias("finished_runs"),
            min_by(run_details, struct("best_val_mae", "run_id")).alias("best"),
        )
        .select("dataset", "finished_runs", "best.*")
    )


def run_config_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training configurations by context length and learning rate. Error metrics cover finished runs only."""
    runs = summarize_runs(spark.read.parquet(f"{data_dir}/run_log.parquet"))
    val_mae = when(col("finished"), col("best_val_mae"))
    return (
        runs.dropna(subset=["context_length", "lr"])
        .groupBy("dataset", "context_length", "lr")
        .agg(
            count("*").alias("runs"),
            count_if("finished").alias("finished_runs"),
            avg(val_mae).alias("mean_val_mae"),
            F.min(val_mae).alias("min_val_mae"),
            avg(when(col("finished"), col("test_mae"))).alias("mean_test_mae"),
        )
    )


def metric_degradation_alerts(
    spark: SparkSession,
    data_dir: str,
    baseline_runs: int = BASELINE_RUNS,
    factor: float = DEGRADATION_FACTOR,
) -> DataFrame:
    """Flag runs whose test MAE exceeds `factor` times the median of the previous `baseline_runs` runs.

    Runs are numbered by a distributed sort on finish time, then each is exploded to its own position and
    the next `baseline_runs` positions. This avoids shuffling all of a dataset's runs into one partition.
    """
    run_log = spark.read.parquet(f"{data_dir}/run_log.parquet")
    runs = (
        run_log.filter(col("entry_name") == "test_mae")
        .groupBy(*RUN_KEY)
        .agg(
            max_by("logged_at", "entry_id").alias("finished_at"),
            last_logged_value("test_mae"),
        )
        .filter(col("test_mae").isNotNull())
    )

    position = col("position")
    runs_with_baselines = (
        add_row_numbers(runs, ["dataset"], ["finished_at", "run_id"])
        .withColumn(
            "judged",
            explode(sequence(position, least(position + baseline_runs, "group_size"))),
        )
        .groupBy("dataset", "judged")
        .agg(
            max_by(struct("run_id", "finished_at", "test_mae"), position).alias("run"),
            sort_array(
                collect_list(when(position < col("judged"), col("test_mae")))
            ).alias("earlier"),
        )
    )

    median_index = (size("earlier") - 1) / 2
    median = (
        get("earlier", floor(median_index).cast("int"))
        + get("earlier", ceil(median_index).cast("int"))
    ) / 2
    is_degraded = col("test_mae") - factor * col("baseline_mae") > DEGRADATION_MARGIN
    return runs_with_baselines.select(
        "dataset", "run.*", median.alias("baseline_mae")
    ).withColumn("degraded", coalesce(is_degraded, lit(False)))
