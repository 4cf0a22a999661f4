"""Jobs that build model input windows from engine histories. Windows are row-based, so cycle gaps are ignored.

If a `histories_dir` written by `store_histories` is given, readings are loaded from it without a shuffle.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    element_at,
    lit,
    posexplode,
    sequence,
    size,
)

from wearline.functions.numeric import window_statistics
from wearline.operators.histories import (
    assign_roles,
    clean_telemetry,
    clean_and_segment,
    segment_histories,
    add_rul_labels,
    build_strided_windows,
)
from wearline.operators.scoring import (
    assemble_windows,
    get_latest_window_rows,
    map_feature_windows,
    select_serving_models,
)
from wearline.plans.regimes import fit_statistics
from wearline.plans.telemetry import read_histories
from wearline.schema import (
    CHANNEL_COLUMNS,
    CONTEXT_LENGTH,
    ENGINE_KEY,
    PATCH_LENGTH,
    PATCH_STRIDE,
    SEED,
    SERVICE_ENGINE_KEY,
    NoDataError,
)
from wearline.sources.storage import (
    ensure_checkpoint_dir,
    new_scratch_dir,
    with_settings,
)

# Consecutive windows differ by one reading. Zstandard's match window is large enough to compress away the overlap.
WINDOW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#window_values": "false",
}
# Each task keeps one writer open per dataset and role. Above this limit, Spark falls back to a sort-based write.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def sliding_windows(
    spark: SparkSession,
    data_dir: str,
    length: int = CONTEXT_LENGTH,
    stride: int = 8,
    histories_dir: str | None = None,
) -> DataFrame:
    """Build raw, strided windows and their targets for custom sequence models.

    `window_values` holds `length` readings of 24 unnormalized channels, oldest first.
    """
    if histories_dir:
        segments = read_histories(spark, histories_dir, length)
    else:
        readings = clean_telemetry(spark.read.parquet(f"{data_dir}/telemetry.parquet"))
        sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")
        segments = add_rul_labels(
            *segment_histories(readings, lookback=max(length - 1, 0)), sidecar
        )
    windows = build_strided_windows(
        segments, "channels", length, stride, keep=["rul_capped"]
    )
    return windows.select(
        *ENGINE_KEY,
        "end_cycle",
        "start_cycle",
        col("rul_capped").alias("target"),
        "window_values",
    )


def window_features(
    spark: SparkSession,
    data_dir: str,
    length: int = CONTEXT_LENGTH,
    histories_dir: str | None = None,
) -> DataFrame:
    """Compute rolling statistics of all normalized channels as features for tabular models.

    Per full window and channel: mean, population standard deviation, last value, and last minus first.
    Vectorized over arrays, because Spark's sliding window frames would recompute 48 aggregates for every row.
    """
    models = select_serving_models(
        spark.read.parquet(f"{data_dir}/checkpoints.parquet")
    )
    if histories_dir:
        segments = read_histories(spark, histories_dir, length)
    else:
        segments, _ = clean_and_segment(
            spark.read.parquet(f"{data_dir}/telemetry.parquet"), lookback=length - 1
        )
    return map_feature_windows(
        segments,
        models,
        length,
        lambda _dataset, windows: window_statistics(windows),
        "means array<double>, stds array<double>, lasts array<double>, deltas array<double>",
    ).drop("start_cycle")


def latest_padded_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest normalized scoring window for each in-service engine.

    Histories shorter than the model's context length are left-padded with their first reading.
    """
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    models = select_serving_models(
        spark.read.parquet(f"{data_dir}/checkpoints.parquet")
    )
    windows = assemble_windows(
        get_latest_window_rows(
            clean_telemetry(telemetry.filter(col("split") == "test")), models
        )
    )
    return windows.select(
        *SERVICE_ENGINE_KEY,
        "padded_rows",
        "operating_regime",
        "cycles",
        "window_values",
    )


def window_patches(
    spark: SparkSession,
    data_dir: str,
    length: int = PATCH_LENGTH,
    stride: int = PATCH_STRIDE,
) -> DataFrame:
    """Split each in-service engine's latest window into overlapping patches per channel.

    The last patch ends at the latest reading; the oldest rows are dropped if they do not fit.
    """
    windows = latest_padded_windows(spark, data_dir)

    last_start = size("cycles") - length
    patch_starts = sequence(last_start % stride, last_start, lit(stride))
    spans = (
        windows.filter(last_start >= 0)
        .select("*", posexplode(patch_starts).alias("patch_no", "start"))
        .select(
            *SERVICE_ENGINE_KEY,
            "patch_no",
            element_at("cycles", col("start") + length).alias("end_cycle"),
            F.slice("window_values", col("start") + 1, length).alias("span"),
        )
    )
    patch = array(*[col("span")[offset][col("index")] for offset in range(length)])
    return spans.select(
        "*", posexplode(lit(CHANNEL_COLUMNS)).alias("index", "channel")
    ).select(
        *SERVICE_ENGINE_KEY, "channel", "patch_no", "end_cycle", patch.alias("patch")
    )


def build_training_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = CONTEXT_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Fit normalization statistics on the training engines, apply them to every role and build labelled windows.

    Writes `statistics`, and `windows` partitioned by dataset and role. Each window is stored as a binary
    tensor, which suits data loaders and is much faster for Spark to write than 1,344 array elements.
    Decode it with `np.frombuffer(window_values, "<f4").reshape(length, 24)`. Returns the stored windows
    with the last reading's features instead of the full tensor.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_scratch_dir(spark)
    segments, blocks = clean_and_segment(
        spark.read.parquet(f"{data_dir}/telemetry.parquet"), lookback=max(length - 1, 0)
    )
    sidecar = spark.read.parquet(f"{data_dir}/rul_sidecar.parquet")

    blocks = assign_roles(blocks, seed=seed).checkpoint()
    labelled_segments = add_rul_labels(segments, blocks, sidecar).withColumnRenamed(
        "rul_capped", "target"
    )
    # The role filter implies the split filter, but only the latter can be pushed down to the scan.
    train_readings = labelled_segments.filter(
        (col("split") == "train") & (col("role") == "train") & ~col("lead_in")
    )
    statistics = fit_statistics(
        train_readings.select("dataset", "channels").checkpoint(), seed
    )
    if (
        blocks.filter(col("readings") >= length)
        .join(broadcast(statistics), "dataset", "left_semi")
        .isEmpty()
    ):
        raise NoDataError(
            f"no engine of a dataset with training data has the {length} complete readings of a window"
        )
    statistics.write.mode("overwrite").parquet(f"{output_dir}/statistics")

    def serialize_windows(_dataset: str, windows: np.ndarray) -> list[np.ndarray]:
        return [
            windows[:, -1],
            np.array(
                [window.tobytes() for window in windows.astype("<f4")], dtype=object
            ),
        ]

    windows = map_feature_windows(
        labelled_segments,
        statistics,
        length,
        serialize_windows,
        "last_features array<double>, window_values binary",
        keep=["role", "target", "operating_regime"],
    )
    with with_settings(spark, CONCURRENT_WRITERS_CONF):
        writer = windows.write.mode("overwrite").options(**WINDOW_WRITE_OPTIONS)
        writer.partitionBy("dataset", "role").parquet(f"{output_dir}/windows")

    # Spark reads an empty partition value back as null.
    stored_windows = (
        spark.read.schema(windows.schema)
        .parquet(f"{output_dir}/windows")
        .fillna({"dataset": ""})
    )
    return stored_windows.select(
        *ENGINE_KEY,
        "end_cycle",
        "start_cycle",
        "role",
        "target",
        "operating_regime",
        "last_features",
    )
