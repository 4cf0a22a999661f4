"""Jobs that train remaining useful life (RUL) models, one per dataset.

There are two model types. For `network`, Spark hash-partitions the windows into shards of bounded size, so
long histories do not cause skew. Each epoch is one Spark job across all datasets: it aggregates the errors
and the Gauss-Newton system of every shard, from which one damped step is solved (Levenberg-Marquardt).
Every step is full-batch, so more data does not require more epochs. For `trees`, Spark ML boosts each dataset
in the JVM, and each epoch adds one tree. In both cases the layout depends only on the dataset's own training
windows, so a model is independent of the cluster size and of other datasets.

Jobs that compare variants name each one `<trial>/<dataset>` and train them as separate datasets.

In its output directory, a job records every epoch and every new best model under `progress`, publishes
each dataset's model under `models` when its training finishes (to be served through `model_dir`), and
appends to the run log in `experiments`, which is a data directory for the experiment reports.
"""

import functools
import itertools
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    row_number,
    sqrt,
    struct,
    to_timestamp_ntz,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.functions.numeric import group_indices_by_value, smooth_l1, to_tensor
from wearline.operators import boosting, regressor
from wearline.operators.histories import (
    assign_roles,
    clean_telemetry,
    select_complete_rows,
    segment_histories,
    drop_superseded,
    repartition_segments,
    summarize_history_blocks,
    add_rul_labels,
    map_windows,
)
from wearline.operators.scoring import (
    MAX_MODELS,
    NORMALIZATION_COLUMNS,
    get_max_context_length,
    map_feature_windows,
    score_latest_windows,
    score_windows,
    select_serving_models,
    with_features,
)
from wearline.operators.skew import sum_arrays
from wearline.plans.fleet import manual_matches, run_fleet_triage
from wearline.plans.regimes import NUM_REGIMES, fit_statistics
from wearline.plans.telemetry import PROCESSED_FILE_PATTERN, read_processed
from wearline.schema import (
    ALERT_THRESHOLD,
    CHANNEL_COLUMNS,
    CONTEXT_LENGTH,
    DEFAULT_RUN_TIME,
    ENGINE_KEY,
    READING_KEY,
    RUL_CAP,
    SEED,
    SENSOR_COLUMNS,
    SERVICE_ENGINE_KEY,
    SETTING_COLUMNS,
)
from wearline.sources.storage import (
    add_small_file,
    ensure_checkpoint_dir,
    find_csv_sets,
    list_paths,
    new_scratch_dir,
    with_settings,
)

logger = logging.getLogger(__name__)

# Model implementations, keyed by the value of `TrainingSettings.model`.
MODELS = {"network": regressor, "trees": boosting}
# Standardize sensors per operating regime, standardize them over the whole dataset, or leave all values raw.
NORMALIZATIONS = ["regime", "global", "none"]


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. If `quantiles` is set, the network predicts those RUL quantiles."""

    context_length: int = CONTEXT_LENGTH
    epochs: int = 150
    patience: int = 25
    # Network only: the initial damping factor is the inverse of this learning rate.
    lr: float = 0.01
    weight_decay: float = 0.3
    seed: int = SEED
    quantiles: tuple[float, ...] = ()
    model: str = "network"
    normalization: str = "regime"
    # Trees only: the tree depth and the fraction of the residual that each tree corrects.
    tree_depth: int = 2
    shrinkage: float = 0.3

    def __post_init__(self):
        if min(self.context_length, self.epochs, self.patience) < 1 or self.lr <= 0:
            raise ValueError(
                "context length, epochs and patience must be at least 1, and lr must be positive"
            )
        if self.model not in MODELS or self.normalization not in NORMALIZATIONS:
            raise ValueError(
                f"the model must be one of {list(MODELS)}, and the normalization one of {NORMALIZATIONS}"
            )
        if self.model == "trees" and (
            self.quantiles
            or not 1 <= self.tree_depth <= 12
            or not 0 < self.shrinkage <= 1
        ):
            raise ValueError(
                "trees learn no quantiles, and need a depth from 1 to 12 and a shrinkage in (0, 1]"
            )


DEFAULT_SETTINGS = TrainingSettings()
# The learning rate is multiplied by SPEED_UP after a step that lowers the loss, otherwise divided by SLOW_DOWN.
SPEED_UP, SLOW_DOWN = 2, 8
MIN_RATE = 1e-30
# Number of datasets boosted concurrently, to keep the cluster busy between their short jobs.
CONCURRENT_BOOSTERS = 8
SHARD_WINDOWS = 4096
# Task startup costs about as much as evaluating this many shards.
MIN_SHARDS_PER_TASK = 4
# Send about one shard per Arrow batch, so Python overlaps computation with transfer and reuses its memory.
SHARD_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}
INTERVAL_QUANTILES = (0.1, 0.5, 0.9)
# Histogram bins per cycle, which sets the resolution of the prediction interval margin.
MARGIN_STEPS = 20
CONTEXT_CHOICES = (36, 56)
PARTITION_BYTES = 128 << 20

# Run tags are UTC timestamps and sort chronologically. A run ID is the tag's digits plus a three-digit trial index.
RUN_TAG_FORMAT = "%Y%m%d_%H%M%S"
TRIALS_PER_RUN = 1000
MODEL_PATH_TEMPLATE = "models/{dataset}/best_model_{dataset}_{run_tag}"
# Significant bits kept in standard deviations. Each mean is rounded to the same step as its standard deviation.
STATISTICS_BITS = 22
FINAL_METRICS = [
    "best_epoch",
    "best_val_mae",
    "test_windows",
    "test_loss",
    "test_mae",
    "test_rmse",
]

# A published model: the checkpoint fields, with `parameters` in place of weights, plus training metadata.
MODEL_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "dataset": pa.string(),
        "run_tag": pa.string(),
        "val_mae": pa.float64(),
        "val_rmse": pa.float64(),
        "context_length": pa.int32(),
        "n_regimes": pa.int32(),
        "op_mean": pa.list_(pa.float64()),
        "op_std": pa.list_(pa.float64()),
        "regime_centers": pa.list_(pa.list_(pa.float64())),
        "sensor_means": pa.list_(pa.list_(pa.float64())),
        "sensor_stds": pa.list_(pa.list_(pa.float64())),
        "normalization": pa.string(),
        "trial": pa.string(),
        "architecture": pa.string(),
        "quantiles": pa.list_(pa.float64()),
        "interval_margin": pa.float64(),
        "parameters": pa.binary(),
        "input_means": pa.list_(pa.float64()),
        "stages_path": pa.string(),
        "best_epoch": pa.int32(),
        "hyperparameters": pa.map_(pa.string(), pa.float64()),
        "history": pa.list_(pa.map_(pa.string(), pa.float64())),
    }
)
# A progress record for a dataset and epoch: its metrics and the model if it is a new best, or the failure reason.
PROGRESS_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "epoch": pa.int32(),
        "metrics": pa.map_(pa.string(), pa.float64()),
        "best_model": pa.struct(MODEL_SCHEMA),
        "failure": pa.string(),
    }
)

LINEAR_WEIGHT_DECAY = 5e-5
# Line search step multipliers for the robust linear fit. The fit has converged when a pass lowers
# the objective by no more than FIT_TOLERANCE * (1 + objective).
STEP_LENGTHS = (1.0, 2.0, 4.0)
FIT_TOLERANCE = 5e-6
MAX_PASSES = 500

# Replicates readings for each trial that uses them, applying `add_trial_prefix` and setting the trial's `role`.
TrialExpander = Callable[[DataFrame], DataFrame]


def train_rul_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str] | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a model per dataset, keep the epoch that is best on held-out engines, and predict every test window."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")
    if datasets:
        telemetry = telemetry.where(col("dataset").isin(*datasets))

    labelled = label_and_assign_roles(telemetry, sidecar, settings).checkpoint()
    statistics = fit_training_statistics(labelled, settings)
    published_dirs = train_models(
        labelled, statistics, settings, datetime.now(UTC), output_dir
    )
    models = load_published_models(spark, published_dirs)

    test_segments, _ = segment_histories(
        labelled.where(col("role") == "test"), lookback=settings.context_length - 1
    )
    predictions = score_windows(test_segments, models).checkpoint()
    log_runs(
        evaluate_runs(models, predictions), f"{output_dir}/experiments/run_log.parquet"
    )
    return predictions.select(
        *SERVICE_ENGINE_KEY, "cycle", "predicted_rul", "actual_rul"
    )


def scheduled_retrain(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    datasets: Sequence[str] | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the nightly job: refresh the `processed` train, val and test splits from the tables, then `retrain`."""
    storage_dir = storage_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")
    if datasets:
        telemetry = telemetry.where(col("dataset").isin(*datasets))

    processed = (
        label_and_assign_roles(telemetry, sidecar, settings)
        .withColumn("split", col("role"))
        .select(
            *READING_KEY,
            *[
                col("channels")[index].alias(name)
                for index, name in enumerate(CHANNEL_COLUMNS)
            ],
            col("rul").alias("RUL"),
            col("rul_capped").alias("RUL_capped"),
        )
    )
    (
        processed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if datasets else "static")
        .partitionBy("dataset", "split")
        .csv(f"{storage_dir}/processed", header=True)
    )
    return retrain(spark, storage_dir, run_time, datasets, settings)


def retrain(
    spark: SparkSession,
    storage_dir: str,
    run_time: datetime,
    datasets: Sequence[str] | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain from the `processed` splits in `storage_dir`, publish timestamped models and return a summary.

    Missing splits are logged; explicitly requested datasets must have train and val. Retries with the same
    UTC `run_time` are idempotent: they keep published models, train the rest, and log each run once.
    """
    ensure_checkpoint_dir(spark)
    stored_splits = find_csv_sets(
        spark, f"{storage_dir}/processed", ["dataset", "split"], PROCESSED_FILE_PATTERN
    )
    splits = []
    published_dirs = []
    pending_datasets = []
    for dataset in datasets or sorted({name for name, _ in stored_splits}):
        missing = [
            split
            for split in ("train", "val", "test")
            if (dataset, split) not in stored_splits
        ]
        if missing:
            logger.warning(
                "%s has no processed %s set in %s",
                dataset,
                " or ".join(missing),
                storage_dir,
            )
        if not datasets and missing not in ([], ["test"]):
            continue
        splits += [(dataset, "train"), (dataset, "val")] + (
            [] if "test" in missing else [(dataset, "test")]
        )
        path = MODEL_PATH_TEMPLATE.format(
            dataset=quote(dataset, safe=""), run_tag=run_time.strftime(RUN_TAG_FORMAT)
        )
        if list_paths(spark, f"{storage_dir}/{path}/*.parquet"):
            published_dirs.append(f"{storage_dir}/{path}")
        else:
            pending_datasets.append(dataset)

    labelled = read_processed(spark, f"{storage_dir}/processed", splits).withColumn(
        "role", col("split")
    )
    train, val, test = checkpoint_splits(labelled, "train", "val", "test")
    train_val = train.unionByName(val)
    is_pending = col("dataset").isin(pending_datasets)
    statistics = fit_training_statistics(train.where(is_pending), settings)
    published_dirs += train_models(
        train_val.where(is_pending), statistics, settings, run_time, storage_dir
    )
    models = load_published_models(spark, published_dirs)

    test_segments, _ = segment_histories(
        test, lookback=get_max_context_length(models) - 1
    )
    runs = evaluate_runs(models, score_windows(test_segments, models))
    log_runs(runs, f"{storage_dir}/experiments/run_log.parquet")

    fit_windows = (
        train_val.groupBy(*ENGINE_KEY)
        .agg(
            greatest(count("*") - settings.context_length + 1, lit(0)).alias("windows")
        )
        .groupBy("dataset")
        .agg(F.sum("windows").alias("fit_windows"))
    )
    return runs.join(fit_windows, "dataset").select(
        "dataset",
        "run_tag",
        col("file_path").alias("model_path"),
        "fit_windows",
        "test_windows",
        "best_epoch",
        "best_val_mae",
        "test_loss",
        "test_mae",
        "test_rmse",
    )


def retrained_fleet_triage(
    spark: SparkSession,
    data_dir: str,
    storage_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    datasets: Sequence[str] | None = None,
    threshold: float = ALERT_THRESHOLD,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain and publish a model per dataset, then triage the fleet with the latest models in `storage_dir`.

    If training fails for a dataset, the failure is logged and it falls back to its previous model, if any.
    """
    storage_dir = storage_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    manuals = spark.read.parquet(f"{data_dir}/manuals.parquet")

    scheduled_retrain(spark, data_dir, storage_dir, run_time, datasets, settings)
    find_manuals = functools.partial(manual_matches, manuals=manuals)
    return run_fleet_triage(
        telemetry,
        load_latest_models(spark, storage_dir),
        find_manuals,
        threshold,
        storage_dir,
        datasets,
    )


def context_length_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lengths: Sequence[int] = CONTEXT_CHOICES,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Select each dataset's context length by validation MAE; ties go to the shorter length.

    All trials share their held-out engines and statistics, and are evaluated only on windows available
    at the longest context length, so their errors are comparable. Models are written under `trials`.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")

    max_length = max(lengths)
    run_time = datetime.now(UTC)
    labelled = label_and_assign_roles(
        telemetry, sidecar, replace(settings, context_length=max_length)
    ).checkpoint()
    statistics = fit_training_statistics(labelled, settings)
    test_segments, _ = segment_histories(
        labelled.where(col("role") == "test"), lookback=max_length - 1
    )
    trial_results = []
    for trial, length in enumerate(lengths):
        trial_settings = replace(settings, context_length=length)
        trial_dir = f"{output_dir}/trials/context_{length}"
        models = load_published_models(
            spark,
            train_models(
                labelled, statistics, trial_settings, run_time, trial_dir, max_length
            ),
        )
        trial_results.append(
            evaluate_runs(
                models, score_windows(test_segments, models, first_end=max_length)
            )
        )
        log_runs(trial_results[-1], f"{output_dir}/experiments/run_log.parquet", trial)

    rank_window = Window.partitionBy("dataset").orderBy(
        "best_val_mae", "context_length"
    )
    return functools.reduce(DataFrame.unionByName, trial_results).select(
        "dataset",
        "context_length",
        "test_windows",
        col("best_val_mae").alias("val_mae"),
        "test_mae",
        (row_number().over(rank_window) == 1).alias("selected"),
    )


def rul_interval_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the 10%, 50% and 90% RUL quantiles and return a prediction interval for each in-service engine.

    Intervals are widened until they cover 80% of the held-out windows. Models are written to the
    `intervals` subdirectory, separate from the serving models.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")

    settings = replace(settings, quantiles=INTERVAL_QUANTILES)
    labelled = label_and_assign_roles(telemetry, sidecar, settings).checkpoint()
    statistics = fit_training_statistics(labelled, settings)
    published_dirs = train_models(
        labelled, statistics, settings, datetime.now(UTC), f"{output_dir}/intervals"
    )
    models = load_published_models(spark, published_dirs)

    actual_rul = (
        when(col("rul") > RUL_CAP, RUL_CAP).otherwise(col("rul")).cast("bigint")
    )
    return (
        score_latest_windows(labelled.where(col("role") == "test"), models)
        .join(sidecar, SERVICE_ENGINE_KEY, "left")
        .select(
            *SERVICE_ENGINE_KEY,
            "latest_cycle",
            actual_rul.alias("actual_rul"),
            col("estimates")[0].alias("rul_low"),
            col("estimates")[1].alias("rul_median"),
            col("estimates")[2].alias("rul_high"),
        )
    )


# Training pipeline steps


def label_and_assign_roles(
    telemetry: DataFrame, sidecar: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Return labelled readings for engines with at least one full window, along with each engine's `role`."""
    complete_rows = select_complete_rows(telemetry)
    eligible_blocks = summarize_history_blocks(complete_rows).where(
        col("readings") >= settings.context_length
    )
    labelled = add_rul_labels(
        drop_superseded(complete_rows),
        assign_roles(eligible_blocks, seed=settings.seed),
        sidecar,
    )
    return labelled.select(*READING_KEY, "channels", "rul", "rul_capped", "role")


def checkpoint_splits(labelled: DataFrame, *splits: str) -> list[DataFrame]:
    """Checkpoint each split separately, since scanning a checkpoint deserializes even the rows filtered out."""
    return [labelled.where(col("split") == split).checkpoint() for split in splits]


def add_trial_prefix(df: DataFrame, trial: Column) -> DataFrame:
    """Rewrite the `dataset` column as `<trial>/<dataset>`. Trial names must not contain a slash."""
    return df.withColumn("dataset", concat_ws("/", trial, "dataset"))


def split_trial_prefix(df: DataFrame) -> DataFrame:
    """Split the names produced by `add_trial_prefix` into `trial` and `dataset` columns."""
    parts = F.split("dataset", "/", 2)
    return df.withColumns({"trial": parts[0], "dataset": parts[1]})


def fit_training_statistics(
    labelled: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Fit the regimes and statistics for the configured normalization, using only rows with role 'train'.

    Values are rounded to well under a millionth of a standard deviation, so floating-point summation
    order on the cluster does not affect the model. A channel whose moments overflow gets the largest
    allowed scale, which effectively zeroes it out.
    """
    readings = labelled.where(col("role") == "train")
    if settings.normalization == "none":
        origin = [0.0] * len(SETTING_COLUMNS)
        num_sensors = len(SENSOR_COLUMNS)
        identity_stats = (
            origin,
            [1.0] * len(SETTING_COLUMNS),
            [origin],
            [[0.0] * num_sensors],
            [[1.0] * num_sensors],
        )
        columns = {
            "n_regimes": lit(1),
            **dict(zip(NORMALIZATION_COLUMNS, map(lit, identity_stats))),
        }
        statistics = readings.select("dataset").distinct().withColumns(columns)
    else:
        statistics = fit_statistics(
            readings,
            settings.seed,
            NUM_REGIMES if settings.normalization == "regime" else 1,
        )
    statistics = (
        statistics.withColumn("normalization", lit(settings.normalization))
        .limit(MAX_MODELS + 1)
        .toArrow()
    )
    if statistics.num_rows > MAX_MODELS:
        raise ValueError(
            f"more than {MAX_MODELS} datasets; run the job on fewer of them at a time"
        )

    rows = statistics.to_pylist()
    mean_to_std = {"op_mean": "op_std", "sensor_means": "sensor_stds"}
    for row in rows:
        finite_stats = {
            name: np.nan_to_num(row[name], nan=1e300).clip(-1e300, 1e300)
            for name in NORMALIZATION_COLUMNS
        }
        for name, values in finite_stats.items():
            rounding_step = np.ldexp(
                1.0,
                np.frexp(finite_stats[mean_to_std.get(name, name)])[1]
                - STATISTICS_BITS,
            )
            row[name] = (np.rint(values / rounding_step) * rounding_step).tolist()
    return labelled.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, statistics.schema)
    )


def build_training_examples(
    labelled: DataFrame,
    statistics: DataFrame,
    settings: TrainingSettings,
    validate_from: int,
    expand_trials: TrialExpander | None,
) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Return each window's `role`, `inputs` and target, plus window counts for datasets with both train and val."""
    length = settings.context_length
    summarize = MODELS[settings.model].summarize_windows

    def select_train_val(df: DataFrame) -> DataFrame:
        df = (expand_trials(df) if expand_trials else df).where(
            col("role").isin("train", "val")
        )
        return df.join(broadcast(statistics), "dataset", "left_semi")

    first_end = when(col("role") == "val", max(length, validate_from)).otherwise(length)
    counts = (
        select_train_val(labelled)
        .groupBy(*ENGINE_KEY, "role")
        .agg(greatest(count("*") - first_end + 1, lit(0)).alias("windows"))
        .groupBy("dataset")
        .agg(
            *[
                F.sum(when(col("role") == role, col("windows")))
                for role in ("train", "val")
            ]
        )
    )
    windows = {
        name: {"train": train, "val": val}
        for name, train, val in sorted(counts.collect())
        if train and val
    }

    # Expand trials after the shuffle, so each reading is shuffled only once.
    segments, _ = segment_histories(
        labelled if expand_trials else select_train_val(labelled), lookback=length - 1
    )
    examples = map_feature_windows(
        select_train_val(repartition_segments(segments)) if expand_trials else segments,
        statistics,
        length,
        lambda _dataset, window_batch: [summarize(window_batch)],
        "inputs array<float>",
        keep=["role", "rul_capped"],
        first_end=first_end,
    )
    return examples, windows


class Run:
    """Training state for one dataset: its epoch history, best `model` so far, and output location."""

    def __init__(
        self, name: str, model: dict, settings: TrainingSettings, storage_dir: str
    ):
        self.name = name
        self.settings = settings
        self.storage_dir = storage_dir
        self.model = {**model, "best_epoch": 0, "history": []}
        self.lowest_error = math.inf

    @property
    def epochs_left(self) -> int:
        """Number of epochs remaining if the validation error does not improve."""
        last_epoch = min(
            self.model["best_epoch"] + self.settings.patience, self.settings.epochs
        )
        return last_epoch - len(self.model["history"])

    def record(self, metrics: dict[str, float], parameters: bytes) -> dict:
        """Record an epoch, keep its parameters if validation error is a new best, and return its `progress` row."""
        self.model["history"].append(metrics)
        epoch = len(self.model["history"])
        error = metrics["val_loss" if self.settings.quantiles else "val_mae"]
        logger.info("%s epoch %d: %s", self.name, epoch, metrics)
        entry = {"dataset": self.name, "epoch": epoch, "metrics": metrics}
        if error < self.lowest_error:
            self.lowest_error = error
            self.model |= {**metrics, "best_epoch": epoch, "parameters": parameters}
            entry["best_model"] = {**self.model, "history": self.model["history"][:]}
        return entry

    def fail(self, error: Exception) -> dict:
        """Log the training failure and return a `progress` row with the reason."""
        epoch = len(self.model["history"])
        logger.error("Training of %s failed in epoch %d: %s", self.name, epoch, error)
        return {"dataset": self.name, "epoch": epoch, "failure": str(error)}

    def publish(self, session: SparkSession) -> str:
        """Write the best model atomically and return its directory."""
        model_dir = f"{self.storage_dir}/{self.model['file_path']}"
        add_small_file(
            session,
            pa.Table.from_pylist([self.model], MODEL_SCHEMA),
            f"{model_dir}/model.parquet",
        )
        logger.info("Published %s", model_dir)
        return model_dir


def train_models(
    labelled: DataFrame,
    statistics: DataFrame,
    settings: TrainingSettings,
    run_time: datetime,
    storage_dir: str,
    validate_from: int = 0,
    expand_trials: TrialExpander | None = None,
) -> list[str]:
    """Train a model per dataset, publish each best model as soon as it finishes, and return their directories.

    Training stops when validation has not improved for `patience` epochs, or after `epochs`. Failures
    are logged and recorded in `progress` without stopping other datasets. Datasets without both training and
    validation windows get no model. Validation can be limited to windows that end at reading `validate_from`
    or later. With `expand_trials`, each trial is trained on its own rows and written to `trials/<trial>`.
    """
    run_tag = run_time.strftime(RUN_TAG_FORMAT)
    logger.info("Run %s trains with %s", run_tag, settings)
    examples, windows = build_training_examples(
        labelled, statistics, settings, validate_from, expand_trials
    )
    hyperparams = {
        name: float(value)
        for name, value in asdict(settings).items()
        if isinstance(value, int | float)
    }

    runs = []
    for stats in sorted(statistics.where(col("dataset").isin(list(windows))).collect()):
        trial, dataset = (
            stats.dataset.split("/", 1) if expand_trials else (None, stats.dataset)
        )
        model = stats.asDict() | {
            "dataset": dataset,
            "trial": trial,
            "run_tag": run_tag,
            "file_path": MODEL_PATH_TEMPLATE.format(
                dataset=quote(dataset, safe=""), run_tag=run_tag
            ),
            "context_length": settings.context_length,
            "architecture": MODELS[settings.model].ARCHITECTURE,
            "quantiles": settings.quantiles,
            # The run log only stores numeric values, so categorical settings are logged as flags.
            "hyperparameters": hyperparams
            | {
                f"model_{settings.model}": 1.0,
                f"normalization_{stats.normalization}": 1.0,
            },
        }
        runs.append(
            Run(
                stats.dataset,
                model,
                settings,
                f"{storage_dir}/trials/{trial}" if expand_trials else storage_dir,
            )
        )
    fit = fit_trees if settings.model == "trees" else fit_networks
    return (
        fit(examples, windows, runs, f"{storage_dir}/progress/run_tag={run_tag}")
        if runs
        else []
    )


def fit_trees(
    examples: DataFrame,
    windows: dict[str, dict[str, int]],
    runs: list[Run],
    progress_dir: str,
) -> list[str]:
    """Boost datasets concurrently. Each stage adds `epochs_left` trees, so none are grown past early stopping."""
    spark, examples = examples.sparkSession, examples.checkpoint()

    def fit_and_publish(run: Run) -> str | None:
        def write_progress(entries: list[dict]) -> None:
            filename = f"epoch-{entries[-1]['epoch']:05d}-{len(entries)}-{quote(run.name, safe='')}.parquet"
            add_small_file(
                spark,
                pa.Table.from_pylist(entries, PROGRESS_SCHEMA),
                f"{progress_dir}/{filename}",
            )

        settings = run.settings
        stages_path = (
            f"stages/{run.model['file_path'].rpartition('/')[2]}-{uuid4().hex}"
        )
        try:
            run_examples = examples.where(col("dataset") == run.name)
            booster = boosting.Booster(
                run_examples, windows[run.name], f"{run.storage_dir}/{stages_path}"
            )
            run.model |= {
                "input_means": booster.input_means(),
                "stages_path": stages_path,
            }
            while run.epochs_left:
                stage_metrics = booster.grow(
                    run.epochs_left,
                    settings.tree_depth,
                    settings.shrinkage,
                    settings.seed,
                )
                epoch_metrics = enumerate(
                    stage_metrics, start=len(run.model["history"]) + 1
                )
                write_progress(
                    [
                        run.record(metrics, booster.parameters(num_trees))
                        for num_trees, metrics in epoch_metrics
                    ]
                )
        except (Py4JJavaError, PySparkException) as error:
            write_progress([run.fail(error)])
            return None
        return run.publish(spark)

    with ThreadPoolExecutor(CONCURRENT_BOOSTERS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_and_publish), run)
            for run in runs
        ]
    return [model_dir for future in futures if (model_dir := future.result())]


def shard_examples(
    examples: DataFrame, windows: dict[str, dict[str, int]], seed: int
) -> DataFrame:
    """Hash windows into shards and return one row per shard, with inputs and targets packed into `examples`."""
    spark = examples.sparkSession
    layout, total_shards = [], 0
    # Consecutive shard IDs fill partitions evenly; hashing so few keys would cause skew.
    for role, dataset in itertools.product(("train", "val"), windows):
        num_shards = math.ceil(windows[dataset][role] / SHARD_WINDOWS)
        layout.append(
            {
                "dataset": dataset,
                "role": role,
                "shards": num_shards,
                "shards_before": total_shards,
            }
        )
        total_shards += num_shards
    shard_bytes = SHARD_WINDOWS * 4 * (regressor.INPUTS + 1)
    parallelism = min(
        math.ceil(total_shards / MIN_SHARDS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    # Round up to full task waves, so no cores sit idle at the end of an epoch.
    num_partitions = parallelism * math.ceil(
        total_shards * shard_bytes / PARTITION_BYTES / parallelism
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by([("unit_nr", "ascending"), ("end_cycle", "ascending")])
        packed = np.column_stack(
            [to_tensor(ordered["inputs"]), to_tensor(ordered["rul_capped"])]
        ).astype(np.float32)
        return (
            ordered.select(["dataset", "role"])
            .slice(0, 1)
            .append_column("examples", [[packed.tobytes()]])
        )

    shard_index = pmod(xxhash64(lit(seed), "unit_nr", "end_cycle"), "shards")
    return (
        examples.join(
            broadcast(spark.createDataFrame(pa.Table.from_pylist(layout))),
            ["dataset", "role"],
        )
        .withColumn("shard_id", (col("shards_before") + shard_index).cast("int"))
        .repartitionById(num_partitions, "shard_id")
        .groupBy("shard_id")
        .applyInArrow(pack_shard, "dataset string, role string, examples binary")
    )


def run_epoch(
    shards: DataFrame, parameters: dict[str, np.ndarray], quantiles: tuple[float, ...]
) -> dict[str, np.ndarray]:
    """Evaluate each dataset's parameters on all its windows in a single Spark job.

    Returns error totals under `train:<dataset>` and `val:<dataset>`, and the summed normal equations
    under `system:<dataset>`. Per-shard terms are single precision, so they sum without rounding error.
    """

    def evaluate_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for dataset, role, packed in zip(
            batch["dataset"].to_pylist(), batch["role"].to_pylist(), batch["examples"]
        ):
            examples = np.frombuffer(packed.as_buffer(), np.float32).reshape(
                -1, regressor.INPUTS + 1
            )
            inputs = examples[:, :-1]
            targets = examples[:, -1]
            estimates = regressor.estimate(parameters[dataset], inputs)
            yield f"{role}:{dataset}", regressor.compute_error_totals(
                estimates, targets, quantiles
            )
            if role == "train":
                yield f"system:{dataset}", regressor.build_normal_equations(
                    parameters[dataset], inputs, targets, quantiles
                )

    with with_settings(shards.sparkSession, SHARD_BATCH_CONF):
        return sum_arrays(
            shards,
            evaluate_batch,
            sum(values.size**2 // 2 for values in parameters.values()),
        )


class NetworkOptimizer:
    """Levenberg-Marquardt optimizer for one run. Tracks the candidate `parameters` and the last accepted ones."""

    def __init__(self, run: Run):
        self.run = run
        self.rate = run.settings.lr / SPEED_UP
        self.lowest_objective = math.inf
        self.parameters = regressor.initialize_parameters(
            max(1, len(run.settings.quantiles)), run.settings.seed
        )
        self.accepted = self.system = None

    def record(self, train: np.ndarray, val: np.ndarray) -> dict:
        """Compute metrics from the current parameters' error totals and record them as an epoch of the run."""
        metrics = {"learning_rate": self.rate}
        for role, totals in (("train", train), ("val", val)):
            loss, mae, mse = (totals[1:] / totals[0]).tolist()
            metrics |= {
                f"{role}_loss": loss,
                f"{role}_mae": mae,
                f"{role}_rmse": math.sqrt(mse),
            }
        return self.run.record(metrics, self.parameters.tobytes())

    def step(self, train: np.ndarray, system: np.ndarray) -> None:
        """Step from the current parameters if the objective improved; otherwise retry with more damping."""
        decay = self.run.settings.weight_decay
        weights = self.parameters.astype(np.float64)
        objective = train[1] / train[0] + decay * weights @ weights / 2
        if not np.isfinite(system).all() or not math.isfinite(objective):
            raise ArithmeticError("the loss is not finite")
        if objective < self.lowest_objective:
            self.accepted, self.system = weights, system / train[0]
            self.lowest_objective, self.rate = objective, self.rate * SPEED_UP
        else:
            self.rate = max(self.rate / SLOW_DOWN, MIN_RATE)
        gradient, packed_lower = np.split(self.system, [len(weights)])
        lower = np.zeros((len(weights), len(weights)))
        lower[np.tri(len(weights), dtype=bool)] = packed_lower
        damped_hessian = (
            lower
            + np.tril(lower, -1).T
            + (1 / self.rate + decay) * np.eye(len(weights))
        )
        delta = np.linalg.solve(damped_hessian, gradient + decay * self.accepted)
        self.parameters = (self.accepted - delta).astype(np.float32)


def interval_margin(shards: DataFrame, run: Run) -> float:
    """Compute the margin that calibrates the best model's prediction intervals on held-out engines.

    Intervals fitted to the training windows are too narrow. This is the smallest margin that reaches the
    nominal coverage on the validation windows (conformalized quantile regression, Romano et al. 2019).
    """
    parameters = run.model["parameters"]
    quantiles = run.settings.quantiles
    num_bins = RUL_CAP * MARGIN_STEPS + 1

    def bin_conformity_scores(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[str, np.ndarray]]:
        for packed in batch["examples"]:
            examples = np.frombuffer(packed.as_buffer(), np.float32).reshape(
                -1, regressor.INPUTS + 1
            )
            estimates = regressor.estimate(parameters, examples[:, :-1])
            targets = examples[:, -1]
            scores = np.maximum(
                estimates[:, 0] - targets, targets - estimates[:, -1]
            ).clip(0, RUL_CAP)
            yield "misses", np.bincount(
                np.ceil(scores * MARGIN_STEPS).astype(int), minlength=num_bins
            )

    val_shards = shards.where((col("dataset") == run.name) & (col("role") == "val"))
    covered_counts = sum_arrays(val_shards, bin_conformity_scores, num_bins)[
        "misses"
    ].cumsum()
    return (
        float(
            covered_counts.searchsorted(
                (max(quantiles) - min(quantiles)) * covered_counts[-1]
            )
        )
        / MARGIN_STEPS
    )


def fit_networks(
    examples: DataFrame,
    windows: dict[str, dict[str, int]],
    runs: list[Run],
    progress_dir: str,
) -> list[str]:
    """Fit the networks of all datasets together, one Spark job per epoch."""
    # A checkpoint would be a second copy on disk, deserialized every epoch. A cache also prunes finished datasets.
    shards = shard_examples(examples, windows, runs[0].settings.seed).persist()
    try:
        return run_training_loop(shards, runs, progress_dir)
    finally:
        shards.unpersist()


def run_training_loop(
    shards: DataFrame, runs: list[Run], progress_dir: str
) -> list[str]:
    """Run epochs over the shards until every run has been published or has failed."""
    spark = shards.sparkSession
    settings = runs[0].settings
    optimizers = {run.name: NetworkOptimizer(run) for run in runs}
    published_dirs = []
    active_shards = shards
    for epoch in itertools.takewhile(lambda _: optimizers, itertools.count()):
        totals = run_epoch(
            active_shards,
            {name: optimizer.parameters for name, optimizer in optimizers.items()},
            settings.quantiles,
        )
        progress = []
        finished_runs = []
        num_evaluated = len(optimizers)
        for name, optimizer in list(optimizers.items()):
            # The first pass evaluates the random initialization and does not count as an epoch.
            if epoch > 0:
                progress.append(
                    optimizer.record(totals[f"train:{name}"], totals[f"val:{name}"])
                )
            try:
                optimizer.step(totals[f"train:{name}"], totals[f"system:{name}"])
            except (ArithmeticError, np.linalg.LinAlgError) as error:
                progress.append(optimizers.pop(name).run.fail(error))
                continue
            if not optimizer.run.epochs_left:
                finished_runs.append(optimizers.pop(name).run)

        entries = pa.Table.from_pylist(progress, PROGRESS_SCHEMA)
        add_small_file(spark, entries, f"{progress_dir}/epoch-{epoch:05d}.parquet")
        for run in finished_runs:
            if settings.quantiles:
                run.model["interval_margin"] = interval_margin(shards, run)
            published_dirs.append(run.publish(spark))
        if len(optimizers) < num_evaluated:
            active_shards = shards.where(col("dataset").isin(list(optimizers)))
    return published_dirs


def load_latest_models(session: SparkSession, storage_dir: str) -> DataFrame:
    """Load each dataset's latest complete model from `storage_dir` for serving. The result may be empty."""
    model_files = list_paths(session, f"{storage_dir}/models/*/*/*.parquet")
    return select_serving_models(
        session.read.schema(from_arrow_schema(MODEL_SCHEMA)).parquet(*model_files)
    )


def load_published_models(
    session: SparkSession, model_dirs: Sequence[str]
) -> DataFrame:
    """Reload one run's models for serving, raising an error if any of them fails validation."""
    stored_models = session.read.schema(from_arrow_schema(MODEL_SCHEMA)).parquet(
        *model_dirs
    )
    trial_path = concat_ws("/", "trial", "file_path")
    models = select_serving_models(
        add_trial_prefix(stored_models, col("trial")).withColumn(
            "file_path", trial_path
        )
    )
    served_paths = tuple(
        model.file_path for model in models.select("file_path").collect()
    )
    if rejected_dirs := [
        model_dir for model_dir in model_dirs if not model_dir.endswith(served_paths)
    ]:
        raise RuntimeError(
            f"published models cannot be served: {', '.join(rejected_dirs)}"
        )
    return models


def evaluate_runs(models: DataFrame, test_predictions: DataFrame) -> DataFrame:
    """Return training metadata and test errors per model. Errors are null if there are no labelled test windows."""
    error = col("predicted_rul") - col("actual_rul")
    test_metrics = test_predictions.groupBy("dataset").agg(
        count(error).alias("test_windows"),
        avg(smooth_l1(error)).alias("test_loss"),
        avg(F.abs(error)).alias("test_mae"),
        sqrt(avg(error * error)).alias("test_rmse"),
    )
    model_metadata = models.drop("parameters").withColumnRenamed(
        "val_mae", "best_val_mae"
    )
    return (
        model_metadata.join(test_metrics, "dataset", "left")
        .fillna({"test_windows": 0})
        .checkpoint()
    )


def log_runs(runs: DataFrame, log_dir: str, trial: Column | int = 0) -> None:
    """Append the settings, epochs and final metrics from `evaluate_runs` to the run log, skipping logged runs."""
    spark = runs.sparkSession
    logger.info(
        "Results\n%s",
        runs.select("dataset", *FINAL_METRICS).toPandas().to_string(index=False),
    )

    final_metrics = map_from_arrays(lit(FINAL_METRICS), array(*FINAL_METRICS))
    entry_groups = concat(
        array(
            struct(
                lit(None).cast("int").alias("step"),
                col("hyperparameters").alias("logged"),
            )
        ),
        transform(
            "history",
            lambda metrics, step: struct(step.alias("step"), metrics.alias("logged")),
        ),
        array(struct(lit(0).alias("step"), final_metrics.alias("logged"))),
    )
    entries = (
        runs.select(
            to_timestamp_ntz("run_tag", lit("yyyyMMdd_HHmmss")).alias("logged_at"),
            (
                F.replace("run_tag", lit("_")).cast("bigint") * TRIALS_PER_RUN + trial
            ).alias("run_id"),
            "dataset",
            inline(entry_groups),
        )
        .select("*", explode("logged").alias("entry_name", "entry_value"))
        .where(col("entry_value").isNotNull())
    )

    max_entry_id = 0
    if list_paths(spark, f"{log_dir}/*.parquet"):
        run_log = spark.read.parquet(log_dir)
        max_entry_id = run_log.agg(F.max("entry_id")).first()[0] or 0
        entries = entries.join(
            run_log.select("dataset", "run_id").distinct(),
            ["dataset", "run_id"],
            "left_anti",
        )
    # There are only a few entries per epoch, so write a single file to make the append atomic.
    (
        entries.repartition(1)
        .withColumn("entry_id", monotonically_increasing_id() + max_entry_id + 1)
        .select(
            "entry_id",
            "logged_at",
            "run_id",
            "dataset",
            "entry_name",
            "step",
            "entry_value",
        )
        .write.mode("append")
        .parquet(log_dir)
    )


# Robust linear regression


def robust_linear_rul_fit(
    spark: SparkSession,
    data_dir: str,
    length: int = CONTEXT_LENGTH,
    weight_decay: float = LINEAR_WEIGHT_DECAY,
) -> DataFrame:
    """Fit a linear model per dataset on each training window's channel means and last values.

    The objective is the mean smooth L1 loss plus weight decay on all but the intercept. Spark ML's Huber
    regression also estimates a scale, so it minimizes a different objective. This uses iteratively reweighted
    least squares (IRLS): each pass aggregates small normal equations over all examples of all datasets.
    Each pass also evaluates several step lengths at once, which greatly reduces the number of passes.
    """
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    models = select_serving_models(
        spark.read.parquet(f"{data_dir}/checkpoints.parquet")
    )

    segments, blocks = segment_histories(
        clean_telemetry(telemetry.where(col("split") == "train")), lookback=length - 1
    )
    examples = map_windows(
        with_features(add_rul_labels(segments, blocks, sidecar=None), models),
        "features",
        length,
        lambda _dataset, windows: [
            np.column_stack(
                [windows.mean(axis=1), windows[:, -1], np.ones(len(windows))]
            )
        ],
        "x array<double>",
        keep=["rul_capped"],
    )
    examples = examples.select("dataset", "x", "rul_capped").checkpoint()

    decay = np.append(np.full(2 * len(CHANNEL_COLUMNS), weight_decay), 0.0)
    candidates = {
        dataset: np.zeros((1, len(decay)))
        for (dataset,) in models.select("dataset").collect()
    }

    def evaluate_candidates(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each candidate's row count, total loss, total absolute error and reweighted Gram matrix."""
        augmented = np.column_stack(
            [to_tensor(batch["x"]), to_tensor(batch["rul_capped"])]
        )
        for dataset, indices in group_indices_by_value(batch["dataset"]):
            rows, sums = augmented[indices], []
            for weights in candidates.get(dataset, []):
                errors = np.abs(rows @ np.append(weights, -1.0))
                loss = np.where(errors < 1, errors * errors / 2, errors - 0.5)
                weighted_rows = rows / np.sqrt(np.maximum(errors, 1))[:, None]
                sums.append(
                    np.append(
                        [len(errors), loss.sum(), errors.sum()],
                        weighted_rows.T @ weighted_rows,
                    )
                )
            if sums:
                yield dataset, np.array(sums)

    fits = {}
    for _ in range(MAX_PASSES):
        if not candidates:
            break
        totals = sum_arrays(
            examples,
            evaluate_candidates,
            len(candidates) * len(STEP_LENGTHS) * len(decay) ** 2,
        )
        evaluated, candidates = candidates, {}
        for dataset, total in totals.items():
            means = total.reshape(len(evaluated[dataset]), -1) / total[0]
            objectives = means[:, 1] + evaluated[dataset] ** 2 @ decay / 2
            best_index = objectives.argmin()
            weights, objective = evaluated[dataset][best_index], float(
                objectives[best_index]
            )

            if dataset not in fits or fits[dataset][
                "objective"
            ] - objective > FIT_TOLERANCE * (1 + objective):
                gram = means[best_index, 3:].reshape(len(decay) + 1, -1)
                system = gram[:-1, :-1] + np.diag(decay)
                scale = 1 / np.sqrt(np.maximum(np.diag(system), np.finfo(float).tiny))
                solution = (
                    scale
                    * np.linalg.lstsq(
                        system * scale * scale[:, None], gram[:-1, -1] * scale
                    )[0]
                )
                candidates[dataset] = weights + np.outer(
                    STEP_LENGTHS, solution - weights
                )
            fits[dataset] = {
                "dataset": dataset,
                "examples": int(total[0]),
                "coefficients": weights[:-1].tolist(),
                "intercept": float(weights[-1]),
                "objective": objective,
                "mae": float(means[best_index, 2]),
            }
    if candidates:
        raise RuntimeError(
            f"the fit of {', '.join(sorted(candidates))} has not converged after {MAX_PASSES} passes"
        )
    return spark.createDataFrame(
        list(fits.values()),
        "dataset string, examples bigint, coefficients array<double>, intercept double, objective double, mae double",
    )
