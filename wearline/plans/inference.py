"""Jobs that validate the stored models, run batch inference on all test windows, and evaluate the results.

`model_dir` is a directory of models published by training; if omitted, the checkpoints table is used.
`histories_dir` is the output of `store_histories`; if set, readings are loaded from it without a shuffle.
"""

import functools
import logging
import uuid
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    pmod,
    regexp_extract,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wearline.functions.numeric import asymmetric_penalty, smooth_l1
from wearline.operators.histories import (
    clean_telemetry,
    segment_histories,
    add_rul_labels,
)
from wearline.operators.scoring import (
    MAX_MODEL_BYTES,
    MAX_MODELS,
    get_max_context_length,
    predict,
    score_latest_windows,
    score_windows,
    select_serving_models,
    validate_models,
)
from wearline.plans.telemetry import read_histories
from wearline.schema import RUL_CAP, SERVICE_ENGINE_KEY
from wearline.sources.storage import (
    ensure_checkpoint_dir,
    new_scratch_dir,
    publish_partitions,
)

logger = logging.getLogger(__name__)

# Approximate number of model versions that a backtest scores in one pass over the fleet.
VERSIONS_PER_PASS = 1000


def checkpoint_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every stored model for missing statistics, shape mismatches and invalid numeric values."""
    checkpoints = spark.read.parquet(f"{data_dir}/checkpoints.parquet")
    return validate_models(checkpoints).select(
        "file_path", "dataset", "valid", "faulty_fields"
    )


def current_checkpoints(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each dataset's serving model, its total version count, and the number of newer invalid versions."""
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )
    model_columns = [
        "dataset",
        "file_path",
        "run_tag",
        "context_length",
        "n_regimes",
        "val_mae",
        "val_rmse",
    ]
    return (
        checkpoints.select("dataset", col("run_tag").alias("other_tag"))
        .join(
            broadcast(select_serving_models(checkpoints).select(*model_columns)),
            "dataset",
        )
        .groupBy(*model_columns)
        .agg(
            count("*").alias("versions"),
            count_if(col("other_tag") > col("run_tag")).alias("newer_invalid"),
        )
    )


def load_test_segments(
    spark: SparkSession,
    data_dir: str,
    histories_dir: str | None,
    length: int,
    datasets: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled test segments for windows of size `length`, and each engine's `readings` count."""
    test_filter = (col("split") == "test") & (
        col("dataset").isin(*datasets) if datasets else True
    )
    if histories_dir:
        segments = blocks = read_histories(spark, histories_dir, length).filter(
            test_filter
        )
    else:
        telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
        segments, blocks = segment_histories(
            clean_telemetry(telemetry.filter(test_filter)), lookback=length - 1
        )
        segments = add_rul_labels(
            segments, blocks, spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")
        )
    return segments, blocks.select(*SERVICE_ENGINE_KEY, "readings").distinct()


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoints_path: str | None = None,
    model_dir: str | None = None,
    datasets: Sequence[str] | None = None,
    histories_dir: str | None = None,
    *,
    run_model: Callable[[Row, np.ndarray], np.ndarray] = predict,
) -> DataFrame:
    """Score every window of every test engine and write `predictions` as CSV partitioned by dataset.

    `checkpoints_path` overrides the checkpoints table in `data_dir`. Row counts and error metrics are
    collected while writing to a staging directory. The scored datasets overwrite their existing partitions
    only if every window has a prediction. Returns the predictions read back from the published files.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    checkpoints_path = checkpoints_path or f"{data_dir}/checkpoints.parquet"
    models = select_serving_models(
        spark.read.parquet(f"{model_dir}/models/*/*" if model_dir else checkpoints_path)
    )

    segments, engines = load_test_segments(
        spark, data_dir, histories_dir, get_max_context_length(models), datasets
    )
    predictions = score_windows(segments, models, run_model=run_model).select(
        "dataset",
        col("unit_nr").alias("unit_number"),
        "cycle",
        "operating_regime",
        "predicted_rul",
        col("actual_rul").cast("double"),
    )

    # Derive the expected window counts from the history lengths, independently of scoring.
    expected = sorted(
        engines.join(broadcast(models.select("dataset", "context_length")), "dataset")
        .filter(col("readings") >= col("context_length"))
        .groupBy("dataset")
        .agg(F.sum(col("readings") - col("context_length") + 1), count("*"))
        .collect()
    )

    def build_metrics(dataset: str) -> Column:
        in_dataset = col("dataset") == dataset
        error = when(in_dataset, col("predicted_rul") - col("actual_rul"))
        return struct(
            count_if(in_dataset),
            F.round(avg(F.abs(error)), 2),
            F.round(sqrt(avg(error * error)), 2),
        )

    observation = Observation()
    staging_dir = f"{output_dir}/staging-{uuid.uuid4().hex}"
    metric_columns = [
        build_metrics(dataset).alias(f"dataset_{i}")
        for i, (dataset, *_) in enumerate(expected)
    ]
    observed = predictions.observe(
        observation, count("*").alias("rows"), *metric_columns
    )
    observed.write.partitionBy("dataset").csv(staging_dir, header=True)

    metrics = [observation.get[f"dataset_{i}"] for i in range(len(expected))]
    actual_counts = [rows for rows, *_ in metrics]
    expected_counts = [windows for _, windows, _ in expected]
    if actual_counts != expected_counts or observation.get["rows"] != sum(
        expected_counts
    ):
        raise RuntimeError(
            f"{observation.get['rows']} predictions {actual_counts} were made for {sum(expected_counts)} windows {expected_counts}"
        )

    published = publish_partitions(
        spark, staging_dir, f"{output_dir}/predictions", keep_others=bool(datasets)
    )
    for dataset_counts, (_, *errors) in zip(expected, metrics):
        logger.info(
            "Predictions written for %s: %d windows of %d engines, MAE %s, RMSE %s",
            *dataset_counts,
            *errors,
        )
    if not published:
        return spark.createDataFrame([], predictions.schema)
    stored = spark.read.option("basePath", f"{output_dir}/predictions").csv(
        published, predictions.schema, header=True
    )
    # Spark reads an empty partition value back as null.
    return stored.fillna({"dataset": ""}).select(*predictions.columns)


def sequence_model_inference(
    spark: SparkSession, data_dir: str, onnx_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `batch_inference` with custom ONNX models, stored as `<dataset>.onnx` in `onnx_dir`.

    Each model maps a float tensor of shape (windows, context length, 24) to one value per window. Input
    windows use the context length and normalization of the dataset's current checkpoint.
    Executors need the `onnxruntime` package.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.onnx")
        .load(onnx_dir)
    )
    file_count, total_bytes = files.agg(count("*"), F.sum("length")).first()
    if not 0 < file_count <= MAX_MODELS or total_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"{onnx_dir} must hold 1 to {MAX_MODELS} .onnx files of at most {MAX_MODEL_BYTES} bytes"
        )
    onnx_models = dict(
        files.select(regexp_extract("path", r"([^/]*)\.onnx$", 1), "content").collect()
    )
    broadcast_models = spark.sparkContext.broadcast(onnx_models)
    sessions = {}

    def run_onnx_model(model: Row, windows: np.ndarray) -> np.ndarray:
        if model.dataset not in sessions:
            import onnxruntime

            # Use a single thread, since Spark already runs one task per core.
            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = options.inter_op_num_threads = 1
            sessions[model.dataset] = onnxruntime.InferenceSession(
                bytes(broadcast_models.value[model.dataset]), options
            )
        session = sessions[model.dataset]
        outputs = session.run(
            None, {session.get_inputs()[0].name: windows.astype(np.float32)}
        )
        return outputs[0].reshape(len(windows), 1)

    return batch_inference(
        spark,
        data_dir,
        output_dir,
        datasets=list(onnx_models),
        run_model=run_onnx_model,
    )


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    histories_dir: str | None = None,
) -> DataFrame:
    """Evaluate each dataset's current model on all labelled test windows, logging datasets without a valid model."""
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )

    models = select_serving_models(checkpoints)
    run_tags = broadcast(models.select("dataset", "run_tag"))
    datasets_without_model = (
        telemetry.select("dataset").distinct().join(run_tags, "dataset", "left_anti")
    )
    for (dataset,) in datasets_without_model.toLocalIterator():
        logger.warning("%s has no valid checkpoint and is skipped", dataset)

    segments, _ = load_test_segments(
        spark, data_dir, histories_dir, get_max_context_length(models)
    )
    error = col("predicted_rul") - col("actual_rul")
    metrics = (
        score_windows(segments, models)
        .filter(col("actual_rul").isNotNull())
        .groupBy("dataset")
        .agg(
            count("*").alias("samples"),
            count_distinct("unit_nr").alias("engines"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(smooth_l1(error)).alias("loss"),
        )
    )
    return run_tags.join(metrics, "dataset")


def checkpoint_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Backtest every valid model version on the labelled fleet, ranking by MAE and flagging the current version."""
    ensure_checkpoint_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )

    readings = clean_telemetry(telemetry.filter(col("split") == "test"))
    error = col("predicted_rul") - least("rul", lit(RUL_CAP))
    num_passes = checkpoints.count() // VERSIONS_PER_PASS + 1
    pass_metrics = []
    for pass_index in range(num_passes):
        versions = checkpoints.filter(
            pmod(xxhash64("file_path"), lit(num_passes)) == pass_index
        )
        pass_metrics.append(
            score_latest_windows(
                readings, select_serving_models(versions, all_versions=True)
            )
            .join(sidecar.filter(col("rul").isNotNull()), SERVICE_ENGINE_KEY)
            .groupBy("file_path", "dataset")
            .agg(
                count("*").alias("engines"),
                avg(F.abs(error)).alias("mae"),
                sqrt(avg(error * error)).alias("rmse"),
                F.sum(asymmetric_penalty(error)).alias("score"),
            )
            .checkpoint()
        )

    current_paths = [
        model.file_path
        for model in select_serving_models(checkpoints).select("file_path").collect()
    ]
    rank_window = Window.partitionBy("dataset").orderBy(
        F.round("mae", 6), desc("file_path")
    )
    return functools.reduce(DataFrame.union, pass_metrics).withColumns(
        {
            "is_current": col("file_path").isin(current_paths),
            "mae_rank": row_number().over(rank_window),
        }
    )
