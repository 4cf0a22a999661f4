"""Model scoring: validation, operating regime assignment, normalization and prediction.

Each model is stored as one row containing its normalization statistics and either the `weights` and `bias`
of a linear model (as in the checkpoints table) or the `parameters` of a trained network or tree ensemble.

Sensor values depend far more on the operating condition than on wear, so the settings are standardized
and assigned to the nearest regime center, and each sensor is standardized within that regime.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    floor,
    forall,
    get,
    greatest,
    lead,
    lit,
    max_by,
    posexplode,
    raise_error,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wearline.functions.numeric import (
    MIN_DEVIATION,
    from_tensor,
    is_finite_vector,
    group_indices_by_value,
    to_tensor,
    usable_scale,
)
from wearline.operators import boosting, regressor
from wearline.operators.histories import WINDOWS_PER_CALL, map_windows
from wearline.schema import (
    CHANNEL_COLUMNS,
    CYCLE_COLUMN,
    ENGINE_KEY,
    RUL_CAP,
    SENSOR_COLUMNS,
    SERVICE_ENGINE_KEY,
    SETTING_COLUMNS,
    require_columns,
)

# Limits on the number of models (and therefore datasets) fitted or served at once, and on their total size.
MAX_MODELS = 4096
MAX_MODEL_BYTES = 128 << 20
# Model metadata attached to each window; `file_path` identifies the model.
MODEL_COLUMNS = ["file_path", "run_tag", "context_length"]
# Statistics used to normalize a model's inputs.
NORMALIZATION_COLUMNS = [
    "op_mean",
    "op_std",
    "regime_centers",
    "sensor_means",
    "sensor_stds",
]
# Maps each architecture to its (feature extraction, prediction) functions.
ARCHITECTURES = {
    regressor.ARCHITECTURE: (regressor.summarize_windows, regressor.estimate),
    boosting.ARCHITECTURE: (boosting.summarize_windows, boosting.estimate),
}


def validate_models(checkpoints: DataFrame) -> DataFrame:
    """Add a `valid` flag and `faulty_fields`, a sorted array of missing, wrongly sized or non-finite fields.

    A field is also invalid if its expected size depends on an invalid field.
    """

    def is_finite_matrix(name: str, num_rows_col: str, num_columns: int) -> Column:
        has_expected_rows = (col(num_rows_col) >= 1) & (size(name) == col(num_rows_col))
        return has_expected_rows & forall(
            name, lambda row: is_finite_vector(row, num_columns)
        )

    rules = {
        "context_length": col("context_length") >= 1,
        "n_regimes": col("n_regimes") >= 1,
        "op_mean": is_finite_vector("op_mean", len(SETTING_COLUMNS)),
        "op_std": is_finite_vector("op_std", len(SETTING_COLUMNS)),
        "regime_centers": is_finite_matrix(
            "regime_centers", "n_regimes", len(SETTING_COLUMNS)
        ),
        "sensor_means": is_finite_matrix(
            "sensor_means", "n_regimes", len(SENSOR_COLUMNS)
        ),
        "sensor_stds": is_finite_matrix(
            "sensor_stds", "n_regimes", len(SENSOR_COLUMNS)
        ),
    }
    if "parameters" in checkpoints.columns:
        rules |= {
            "architecture": col("architecture").isin(*ARCHITECTURES),
            "parameters": F.length("parameters") > 0,
        }
    else:
        rules |= {
            "weights": is_finite_matrix(
                "weights", "context_length", len(CHANNEL_COLUMNS)
            ),
            "bias": F.abs("bias") < math.inf,
        }
    require_columns(
        checkpoints.columns, ["file_path", "dataset", "run_tag", *rules], "checkpoints"
    )

    invalid_fields = array_compact(
        array(*[when(rules[name], None).otherwise(name) for name in sorted(rules)])
    )
    return checkpoints.withColumn("faulty_fields", invalid_fields).withColumn(
        "valid", size("faulty_fields") == 0
    )


def select_serving_models(
    checkpoints: DataFrame, all_versions: bool = False
) -> DataFrame:
    """Return the latest valid model for each dataset, by highest run tag and then highest file path.

    With `all_versions`, return every valid model, with `is_current` flagging the latest. The result is checked
    against the count and size limits and materialized as a local relation, so it is safe to broadcast or collect.
    """
    latest_first = Window.partitionBy("dataset").orderBy(
        desc("run_tag"), desc("file_path")
    )
    valid_models = (
        validate_models(checkpoints)
        .filter(col("valid"))
        .withColumn("is_current", row_number().over(latest_first) == 1)
    )
    row_bytes = 8 * len(CHANNEL_COLUMNS)
    parameter_bytes = (
        F.length("parameters")
        if "parameters" in checkpoints.columns
        else size("weights") * row_bytes
    )
    total_bytes = F.sum(parameter_bytes + col("n_regimes") * 2 * row_bytes).over(
        Window.partitionBy("valid")
    )
    size_error = raise_error(
        f"the models hold more than {MAX_MODEL_BYTES} bytes; serve fewer at a time"
    )
    models = (
        (valid_models if all_versions else valid_models.filter(col("is_current")))
        .orderBy("dataset", "file_path")
        .limit(MAX_MODELS + 1)
        .withColumn(
            "is_current",
            when(total_bytes <= MAX_MODEL_BYTES, col("is_current")).otherwise(
                size_error
            ),
        )
        .select(*checkpoints.columns, "is_current")
        .toArrow()
    )
    if models.num_rows > MAX_MODELS:
        raise ValueError(
            f"more than {MAX_MODELS} models; run the job on fewer datasets at a time"
        )
    return checkpoints.sparkSession.createDataFrame(models)


def get_max_context_length(models: DataFrame) -> int:
    """Return the largest `context_length` among the serving models."""
    return max(
        (length for (length,) in models.select("context_length").collect()), default=1
    )


def with_regimes(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Join readings to their dataset's model and add the nearest `operating_regime` and its `squared_distance`.

    Readings without a model are dropped, and distance ties resolve to the first center. There are at
    most `MAX_MODELS` models, so they are broadcast to avoid shuffling the readings.
    """
    axes = range(len(SETTING_COLUMNS))
    regimes = range(
        max(
            (len(centers) for (centers,) in models.select("regime_centers").collect()),
            default=1,
        )
    )

    # Use scalar columns instead of nested arrays to stay in codegen. Missing centers are null and never selected.
    scalars = {f"mean_{axis}": get("op_mean", axis) for axis in axes}
    scalars |= {f"std_{axis}": usable_scale(get("op_std", axis)) for axis in axes}
    scalars |= {
        f"center_{regime}_{axis}": get("regime_centers", regime)[axis]
        for regime in regimes
        for axis in axes
    }
    standardized = {
        f"setting_{axis}": (get("channels", axis) - col(f"mean_{axis}"))
        / col(f"std_{axis}")
        for axis in axes
    }
    distances = [
        sum(
            (col(f"setting_{axis}") - col(f"center_{regime}_{axis}")) ** 2
            for axis in axes
        )
        for regime in regimes
    ]
    return (
        readings.join(broadcast(models.withColumns(scalars)), "dataset")
        .withColumns(standardized)
        .withColumn("distances", array(*distances))
        .select(
            *readings.columns,
            *models.drop("dataset").columns,
            (array_position("distances", array_min("distances")).cast("int") - 1).alias(
                "operating_regime"
            ),
            array_min("distances").alias("squared_distance"),
        )
    )


def with_features(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Apply `with_regimes` and add the 24 `features`: settings standardized globally and sensors per regime."""
    models_with_scaling = models.withColumns(
        {
            "shifts": transform("sensor_means", lambda means: concat("op_mean", means)),
            "scales": transform(
                "sensor_stds",
                lambda stds: transform(concat("op_std", stds), usable_scale),
            ),
        }
    )
    centered = zip_with(
        "channels",
        get("shifts", "operating_regime"),
        lambda value, shift: value - shift,
    )
    features = zip_with(
        centered, get("scales", "operating_regime"), lambda value, scale: value / scale
    )
    return (
        with_regimes(readings, models_with_scaling)
        .withColumn("features", features)
        .drop("shifts", "scales")
    )


def normalize(model: Row, channels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's operating regime and features. Executor-side NumPy equivalent of `with_features`."""
    shifts = np.array([[*model.op_mean, *means] for means in model.sensor_means])
    scales = np.array([[*model.op_std, *stds] for stds in model.sensor_stds])
    scales[scales < MIN_DEVIATION] = 1.0
    centers = np.array(model.regime_centers)
    axes = range(len(SETTING_COLUMNS))
    with np.errstate(over="ignore", invalid="ignore"):
        settings = [
            (channels[:, axis, None] - shifts[0, axis]) / scales[0, axis]
            for axis in axes
        ]
        regimes = sum((settings[axis] - centers[:, axis]) ** 2 for axis in axes).argmin(
            axis=1
        )
        return regimes, (channels - shifts[regimes]) / scales[regimes]


def map_feature_windows(
    segments: DataFrame,
    models: DataFrame,
    window_length: int,
    window_fn: Callable[[str, np.ndarray], Sequence[np.ndarray]],
    output_schema: str,
    **options,
) -> DataFrame:
    """Run `map_windows` on normalized segments, using one model per dataset and dropping datasets without one.

    Channels are normalized in the task that assembles the windows, because raw values are much smaller to shuffle.
    `options` may include `operating_regime` in `keep`, and may reference the model's `context_length` if present.
    """
    models_by_dataset = {
        model.dataset: model
        for model in models.select("dataset", *NORMALIZATION_COLUMNS).collect()
    }

    def normalize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        channels = to_tensor(batch["channels"])
        regimes = np.empty(len(channels), np.int32)
        features = np.empty(channels.shape)
        for dataset, indices in group_indices_by_value(batch["dataset"]):
            regimes[indices], features[indices] = normalize(
                models_by_dataset[dataset], channels[indices]
            )
        columns = dict(zip(batch.schema.names, batch.columns))
        return pa.record_batch(
            columns
            | {"operating_regime": pa.array(regimes), "channels": from_tensor(features)}
        )

    model_lookup = models.select(
        *[name for name in ("dataset", "context_length") if name in models.columns]
    )
    rows = segments.join(broadcast(model_lookup), "dataset").withColumn(
        "operating_regime", lit(None).cast("int")
    )
    return map_windows(
        rows,
        "channels",
        window_length,
        window_fn,
        output_schema,
        prepare=normalize_batch,
        **options,
    )


def get_latest_window_rows(
    readings: DataFrame, models: DataFrame, key_cols: Sequence[str] = SERVICE_ENGINE_KEY
) -> DataFrame:
    """Return the normalized rows of each in-service engine's latest window, once per model of its dataset.

    `step` is the 0-based position in the window, oldest first. Short histories are left-padded with their first
    reading. Spark applies the `recency` limit in each task before the shuffle, so full histories are not shuffled.
    Add columns to `key_cols` to distinguish multiple histories of the same engine.
    """
    latest_first = Window.partitionBy(*reversed(key_cols)).orderBy(desc(CYCLE_COLUMN))
    latest_readings = (
        readings.select(*key_cols, CYCLE_COLUMN, "channels")
        .withColumn("recency", row_number().over(latest_first))
        .filter(col("recency") <= get_max_context_length(models))
        .withColumn("is_oldest", lead(CYCLE_COLUMN).over(latest_first).isNull())
    )
    reading_step = col("context_length") - col("recency")
    steps = sequence(when(col("is_oldest"), 0).otherwise(reading_step), reading_step)
    return (
        with_features(latest_readings, models)
        .filter(reading_step >= 0)
        .select(
            *key_cols,
            *MODEL_COLUMNS,
            CYCLE_COLUMN,
            "operating_regime",
            "features",
            explode(steps).alias("step"),
        )
    )


def assemble_windows(
    window_rows: DataFrame, key_cols: Sequence[str] = SERVICE_ENGINE_KEY
) -> DataFrame:
    """Group `get_latest_window_rows` output into one row per engine and model, with `cycles` and `window_values`."""
    cycles = col(f"steps.{CYCLE_COLUMN}")
    return (
        window_rows.groupBy(*key_cols, *MODEL_COLUMNS)
        .agg(
            sort_array(
                collect_list(
                    struct("step", CYCLE_COLUMN, "operating_regime", "features")
                )
            ).alias("steps")
        )
        .select(
            *key_cols,
            *MODEL_COLUMNS,
            (size(cycles) - size(array_distinct(cycles))).alias("padded_rows"),
            array_max(cycles).alias("latest_cycle"),
            element_at("steps", -1)["operating_regime"].alias("operating_regime"),
            cycles.alias("cycles"),
            col("steps.features").alias("window_values"),
        )
    )


def predict(model: Row, windows: np.ndarray) -> np.ndarray:
    """Return one row of predictions per normalized window. Runs on executors.

    Each row holds a point estimate, or ascending quantiles for a quantile model.
    """
    if "parameters" in model:
        extract_features, predict_fn = ARCHITECTURES[model.architecture]
        estimates = predict_fn(model.parameters, extract_features(windows))
        if model.interval_margin:
            estimates[:, [0, -1]] += -model.interval_margin, model.interval_margin
        return estimates.clip(0, RUL_CAP)
    return (
        windows.reshape(len(windows), -1) @ np.reshape(model.weights, (-1, 1))
        + model.bias
    )


def score_latest_windows(
    readings: DataFrame, models: DataFrame, key_cols: Sequence[str] = SERVICE_ENGINE_KEY
) -> DataFrame:
    """Score each in-service engine's latest window, padded if needed, with every given model for its dataset."""
    return score_window_rows(
        get_latest_window_rows(readings, models, key_cols), models, key_cols
    )


def score_collected_readings(
    histories: DataFrame, models: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Score like `score_latest_windows`, for rows that already hold their `latest` readings in cycle order.

    Uses one model per dataset and returns `latest_cycle` and `predicted_rul` without shuffling the readings.
    """
    models_by_dataset = {model.dataset: model for model in models.collect()}
    latest_readings = histories.join(
        broadcast(models.select("dataset")), "dataset", "left_semi"
    ).select(
        *key_cols,
        array_max(f"latest.{CYCLE_COLUMN}").alias("latest_cycle"),
        col("latest.channels").alias("tail"),
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dataset, indices in group_indices_by_value(batch["dataset"]):
                for start in range(0, len(indices), WINDOWS_PER_CALL):
                    model = models_by_dataset[dataset]
                    chunk = batch.take(indices[start : start + WINDOWS_PER_CALL])
                    _, features = normalize(model, to_tensor(chunk["tail"].flatten()))
                    lengths = to_tensor(chunk["tail"].value_lengths())[:, None]
                    window_indices = lengths.cumsum(axis=0) - np.minimum(
                        np.arange(model.context_length, 0, -1), lengths
                    )
                    estimates = predict(model, features[window_indices])
                    point_estimates = from_tensor(estimates[:, estimates.shape[1] // 2])
                    yield chunk.drop_columns("tail").append_column(
                        "rul", point_estimates
                    )

    scored = latest_readings.mapInArrow(
        score_batches, f"{latest_readings.drop('tail').schema.toDDL()}, rul double"
    )
    rul = col("rul")
    return scored.withColumn("predicted_rul", when(rul <= 0, 0.0).otherwise(rul)).drop(
        "rul"
    )


def score_window_rows(
    window_rows: DataFrame,
    models: DataFrame,
    key_cols: Sequence[str] = SERVICE_ENGINE_KEY,
) -> DataFrame:
    """Score each window from `get_latest_window_rows` with its associated model.

    Returns `latest_cycle`, `operating_regime` and `predicted_rul`, floored at 0. Models with `parameters`
    also return an `estimates` array, whose middle element is `predicted_rul`.
    """
    if "parameters" in models.columns:
        models_by_path = {model.file_path: model for model in models.collect()}
        windows = assemble_windows(window_rows, key_cols).drop("cycles")

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file_path, indices in group_indices_by_value(batch["file_path"]):
                    for start in range(0, len(indices), WINDOWS_PER_CALL):
                        chunk = batch.take(indices[start : start + WINDOWS_PER_CALL])
                        estimates = predict(
                            models_by_path[file_path], to_tensor(chunk["window_values"])
                        )
                        yield chunk.drop_columns("window_values").append_column(
                            "estimates", from_tensor(estimates)
                        )

        scored = windows.mapInArrow(
            score_batches,
            f"{windows.drop('window_values').schema.toDDL()}, estimates array<double>",
        )
        rul = get("estimates", floor(size("estimates") / 2).cast("int"))
    else:
        # Linear models skip window assembly: the per-reading dot products are summed in the JVM.
        weights = models.select(
            "file_path", "bias", posexplode("weights").alias("step", "weights")
        )
        products = zip_with("features", "weights", lambda value, weight: value * weight)
        scored = (
            window_rows.join(broadcast(weights), ["file_path", "step"])
            .withColumn(
                "term",
                aggregate(products, lit(0.0), lambda acc, product: acc + product),
            )
            .groupBy(*key_cols, *MODEL_COLUMNS)
            .agg(
                F.max(CYCLE_COLUMN).alias("latest_cycle"),
                max_by("operating_regime", "step").alias("operating_regime"),
                (F.max("bias") + F.sum("term")).alias("predicted_rul"),
            )
        )
        rul = col("predicted_rul")
    return scored.withColumn("predicted_rul", when(rul <= 0, 0.0).otherwise(rul))


def score_windows(
    segments: DataFrame,
    models: DataFrame,
    engine_key: Sequence[str] = ENGINE_KEY,
    first_end: int | None = None,
    run_model: Callable[[Row, np.ndarray], np.ndarray] = predict,
) -> DataFrame:
    """Score every full window with its dataset's model, without padding inputs or clipping the model's output.

    Segments must be labelled and include enough lookback for `get_max_context_length`. Each output row has
    the engine key, `predicted_rul`, and the `cycle`, `operating_regime` and capped label `actual_rul`
    of the window's last reading. Windows that end before reading `first_end` are skipped.
    """
    models_by_dataset = {model.dataset: model for model in models.collect()}

    def score_batch(dataset: str, windows: np.ndarray) -> list[np.ndarray]:
        model = models_by_dataset[dataset]
        estimates = run_model(model, windows[:, -model.context_length :])
        return [estimates[:, estimates.shape[1] // 2].astype(np.float64)]

    scored = map_feature_windows(
        segments,
        models,
        get_max_context_length(models),
        score_batch,
        "predicted_rul double",
        keep=["operating_regime", "rul_capped"],
        first_end=greatest("context_length", lit(first_end)),
        engine=engine_key,
    )
    return scored.select(
        *engine_key,
        col("end_cycle").alias("cycle"),
        "operating_regime",
        "predicted_rul",
        col("rul_capped").alias("actual_rul"),
    )
