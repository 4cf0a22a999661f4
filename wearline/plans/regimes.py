"""Jobs that fit, refine and apply operating regimes and normalization statistics.

Regimes are found by k-means on the standardized settings, which are aggregated into the leaves of a kd-tree
(see `wearline.operators.kdtree`). Each randomly initialized run first converges on those aggregates, then is
refined by exact passes over the points. All datasets and runs are batched, so each pass is one Spark job.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wearline.functions.numeric import (
    exact_mean,
    exact_std,
    from_tensor,
    group_indices_by_value,
    to_tensor,
    usable_scale,
)
from wearline.operators.histories import clean_telemetry
from wearline.operators.kdtree import Leaves, build_tree, squared_distances
from wearline.operators.scoring import (
    MAX_MODELS,
    select_serving_models,
    with_features,
    with_regimes,
)
from wearline.schema import (
    READING_KEY,
    SEED,
    SENSOR_COLUMNS,
    SETTING_COLUMNS,
    require_columns,
)
from wearline.sources.storage import ensure_checkpoint_dir, new_scratch_dir

logger = logging.getLogger(__name__)

NUM_REGIMES = 6
KMEANS_STARTS = 20
# A run has converged once no center would shift by more than MAX_MOVE, in standardized units, and
# the update would reduce the cost by a fraction of at most MAX_GAIN.
MAX_MOVE, MAX_GAIN = 0.02, 0.001
MAX_ITERATIONS = 300
# Scales each center's step towards its cluster mean. Below 2 the cost still decreases, in fewer passes.
OVER_RELAXATION_FACTOR = 1.5
# Round centers to this many decimals so that results do not depend on the distributed summation order.
DECIMALS = 10

SENSOR_STATISTICS_COLUMNS = [
    "dataset",
    "operating_regime",
    "sensor_no",
    "readings",
    "mean",
    "std",
]


def compute_setting_moments(readings: DataFrame) -> DataFrame:
    """Compute the reading count, mean and standard deviation (safe for scaling) per dataset and setting."""
    return (
        readings.select(
            "dataset",
            *[
                col("channels")[axis].alias(name)
                for axis, name in enumerate(SETTING_COLUMNS)
            ],
        )
        .unpivot("dataset", SETTING_COLUMNS, "setting", "value")
        .groupBy("dataset", "setting")
        .agg(
            count("*").alias("readings"),
            exact_mean("value").alias("mean"),
            usable_scale(exact_std("value")).alias("std"),
        )
    )


def compute_sensor_moments(readings: DataFrame, regimes: DataFrame) -> DataFrame:
    """Compute the reading count, mean and standard deviation (safe for scaling) per dataset, regime and raw sensor."""
    sensors = F.slice("channels", len(SETTING_COLUMNS) + 1, len(SENSOR_COLUMNS))
    return (
        with_regimes(readings, regimes)
        .select(
            "dataset", "operating_regime", posexplode(sensors).alias("index", "value")
        )
        .groupBy("dataset", "operating_regime", (col("index") + 1).alias("sensor_no"))
        .agg(
            count("*").alias("readings"),
            exact_mean("value").alias("mean"),
            usable_scale(exact_std("value")).alias("std"),
        )
    )


def build_weighted_points(readings: DataFrame, scaling_stats: DataFrame) -> DataFrame:
    """Return each dataset's distinct settings as a standardized `point`, weighted by its `readings` count.

    Settings repeat often, so deduplicating them makes iterations much cheaper. `scaling_stats` has one row per dataset.
    """
    raw = col("settings")
    mean = col("op_mean")
    std = col("op_std")
    point = array(
        *[
            (raw[axis] - mean[axis]) / usable_scale(std[axis])
            for axis in range(len(SETTING_COLUMNS))
        ]
    )
    return (
        readings.groupBy(
            "dataset", F.slice("channels", 1, len(SETTING_COLUMNS)).alias("settings")
        )
        .agg(count("*").alias("readings"))
        .join(broadcast(scaling_stats), "dataset")
        .select(
            "dataset",
            xxhash64("settings").alias("point_id"),
            point.alias("point"),
            "readings",
        )
    )


def update_centers(centers: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each cluster's mean as its new center. Empty clusters keep their current center."""
    weights = totals[..., :1]
    return np.divide(totals[..., 2:], weights, out=centers.copy(), where=weights > 0)


def initialize_centers(
    leaves: Leaves, n_regimes: int, n_runs: int, seed: int
) -> np.ndarray:
    """Initialize each run with k-means++ on a dataset's leaves, then apply Lloyd iterations to the leaf aggregates.

    If there are fewer leaves than `n_regimes`, each run gets one center per leaf.
    """
    rng = np.random.default_rng(seed)
    centers = np.empty((n_runs, 0, len(SETTING_COLUMNS)))
    for _ in range(min(n_regimes, len(leaves.ids))):
        min_sq_dists = (
            squared_distances(leaves.means, centers).min(axis=1)
            if centers.size
            else 1.0
        )
        sampled_indices = (
            leaves.weights
            * min_sq_dists
            / rng.exponential(size=(n_runs, len(leaves.ids)))
        ).argmax(axis=1)
        centers = np.hstack([centers, leaves.means[sampled_indices, None]])

    active_runs = np.arange(n_runs)
    for _ in range(MAX_ITERATIONS):
        prev_centers = centers[active_runs]
        centers[active_runs] = update_centers(
            prev_centers, leaves.totals(prev_centers)
        ).round(DECIMALS)
        active_runs = active_runs[
            (centers[active_runs] != prev_centers).any(axis=(1, 2))
        ]
        if not len(active_runs):
            break
    return centers


def sample_next_centers(
    points: DataFrame, centers: Mapping[str, np.ndarray], rng: np.random.Generator
) -> dict:
    """Sample the next k-means++ center per dataset and run, in one Spark job over the `build_weighted_points` output.

    Uses weighted sampling with exponential keys: a point's score is its weight times its squared distance to the run's
    nearest center, divided by an exponential variate. The highest is selected. Datasets without candidates are omitted.
    """
    seed = rng.integers(1 << 62)

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates, weights, ids = (
                to_tensor(batch[name]) for name in ("point", "readings", "point_id")
            )
            for dataset, rows in group_indices_by_value(batch["dataset"]):
                if dataset not in centers:
                    continue
                chosen = centers[dataset]
                run_ids = np.arange(len(centers[dataset]))
                min_sq_dists = (
                    squared_distances(coordinates[rows], chosen).min(axis=1)
                    if chosen.size
                    else np.ones(1)
                )
                # Multiply-shift hashing gives each run its own uniform variate for each point.
                factors = (
                    np.random.default_rng(seed).integers(
                        1 << 64, size=(len(run_ids), 1), dtype=np.uint64
                    )
                    | 1
                )
                uniform = ((ids[rows].view(np.uint64) * factors >> 12) + 0.5) / 2**52
                scores = (
                    weights[rows]
                    * min_sq_dists.round(2 * DECIMALS - 2)
                    / -np.log(uniform)
                )
                best_indices = scores.argmax(axis=1)
                candidates = {
                    "speed": scores[run_ids, best_indices],
                    "point": from_tensor(coordinates[rows[best_indices]]),
                }
                yield pa.record_batch(
                    {
                        "dataset": [dataset] * len(run_ids),
                        "start": run_ids,
                        **candidates,
                    }
                )

    sampled = defaultdict(list)
    for dataset, _, point in sorted(
        points.mapInArrow(
            sample_candidates,
            "dataset string, start bigint, speed double, point array<double>",
        )
        .filter(col("speed") > 0)
        .groupBy("dataset", "start")
        .agg(F.max(struct("speed", "point"))["point"])
        .collect()
    ):
        sampled[dataset].append(point)
    return {
        dataset: np.array(samples)
        for dataset, samples in sampled.items()
        if len(samples) == len(centers[dataset])
    }


def fit_regimes(
    readings: DataFrame,
    n_regimes: int = NUM_REGIMES,
    n_runs: int = KMEANS_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Return the setting statistics and the lowest-cost result of `n_runs` k-means runs for each dataset.

    `regime_centers` is sorted in ascending order; `regime_readings` and `regime_costs` are aligned with it.
    A dataset with fewer distinct settings than `n_regimes` gets one center for each.
    """
    spark = readings.sparkSession
    ensure_checkpoint_dir(spark)
    scaling_stats = (
        compute_setting_moments(readings)
        # If a setting's moments overflow, scale it to effectively zero instead of producing NaN.
        .withColumn("mean", when(F.abs("mean") < math.inf, col("mean")).otherwise(0.0))
        .withColumn("std", least("std", lit(1e300)))
        .groupBy("dataset")
        .agg(
            sort_array(collect_list(struct("setting", "mean", "std"))).alias("moments")
        )
        .select(
            "dataset",
            col("moments.mean").alias("op_mean"),
            col("moments.std").alias("op_std"),
        )
        .limit(MAX_MODELS + 1)
        .toArrow()
    )
    if scaling_stats.num_rows > MAX_MODELS:
        raise ValueError(
            f"more than {MAX_MODELS} datasets; run the job on fewer of them at a time"
        )
    datasets = scaling_stats["dataset"].to_pylist()
    tree = build_tree(
        build_weighted_points(readings, spark.createDataFrame(scaling_stats)),
        len(datasets),
    )

    points = tree.points
    rng = np.random.default_rng(seed)
    active_runs = {
        dataset: initialize_centers(tree.leaves[dataset], n_regimes, n_runs, seed)
        for dataset in datasets
    }
    # If a dataset has fewer leaves than regimes, sample its remaining centers from the points.
    while incomplete := {
        dataset: centers
        for dataset, centers in active_runs.items()
        if centers.shape[1] < n_regimes
    }:
        if not (next_centers := sample_next_centers(points, incomplete, rng)):
            break
        for dataset, samples in next_centers.items():
            active_runs[dataset] = np.hstack(
                [active_runs[dataset], samples.round(DECIMALS)[:, None]]
            )

    finished_runs = defaultdict(list)
    for iteration in range(1, MAX_ITERATIONS + 1):
        if not active_runs:
            break
        active_runs = {
            dataset: np.array([sorted(run.tolist()) for run in runs])
            for dataset, runs in active_runs.items()
        }
        remaining_runs = defaultdict(list)
        for dataset, totals in tree.lloyd_pass(active_runs).items():
            # Resample the centers of empty clusters.
            replacements = {}
            if not totals[..., 0].all():
                replacements = sample_next_centers(
                    points,
                    {dataset: active_runs[dataset]},
                    np.random.default_rng([seed, iteration]),
                )
            for run_id, (centers, run_totals) in enumerate(
                zip(active_runs[dataset], totals)
            ):
                counts = run_totals[:, 0]
                costs = run_totals[:, 1]
                means = update_centers(centers, run_totals)
                shifts = np.linalg.norm(means - centers, axis=1).round(DECIMALS - 1)
                gain = counts @ shifts**2
                converged = (
                    counts.all()
                    and shifts.max() <= MAX_MOVE
                    and gain <= MAX_GAIN * costs.sum()
                )
                if converged or iteration == MAX_ITERATIONS:
                    if not converged:
                        logger.warning(
                            "A k-means start of %s has not converged in %d passes",
                            dataset,
                            iteration,
                        )
                    finished_runs[dataset].append(
                        (centers.tolist(), counts.astype(int).tolist(), costs.tolist())
                    )
                    continue
                if iteration > 1:
                    means = centers + OVER_RELAXATION_FACTOR * (means - centers)
                if dataset in replacements and not counts.all():
                    means[counts.argmin()] = replacements[dataset][run_id]
                remaining_runs[dataset].append(means.round(DECIMALS))
        active_runs = remaining_runs

    best_runs = [
        min(finished_runs[dataset], key=lambda run: np.float32(sum(run[2])))
        for dataset in datasets
    ]
    return spark.createDataFrame(
        scaling_stats.append_column(
            "regime_centers",
            pa.array([run[0] for run in best_runs], pa.list_(pa.list_(pa.float64()))),
        )
        .append_column(
            "regime_readings",
            pa.array([run[1] for run in best_runs], pa.list_(pa.int64())),
        )
        .append_column(
            "regime_costs",
            pa.array([run[2] for run in best_runs], pa.list_(pa.float64())),
        )
    )


def fit_statistics(
    readings: DataFrame, seed: int = SEED, n_regimes: int = NUM_REGIMES
) -> DataFrame:
    """Fit setting statistics, regimes and per-regime sensor statistics. Return one row per dataset, in model format."""
    regimes = fit_regimes(readings, n_regimes, seed=seed)
    sensor_stats = (
        compute_sensor_moments(readings, regimes)
        .groupBy("dataset", "operating_regime")
        .agg(
            sort_array(collect_list(struct("sensor_no", "mean", "std"))).alias(
                "sensors"
            )
        )
        .groupBy("dataset")
        .agg(
            sort_array(collect_list(struct("operating_regime", "sensors")))[
                "sensors"
            ].alias("by_regime")
        )
    )
    statistics = regimes.join(sensor_stats, "dataset").select(
        "dataset",
        size("regime_centers").alias("n_regimes"),
        "op_mean",
        "op_std",
        "regime_centers",
        transform("by_regime", lambda regime: regime["mean"]).alias("sensor_means"),
        transform("by_regime", lambda regime: regime["std"]).alias("sensor_stds"),
    )
    return readings.sparkSession.createDataFrame(statistics.toArrow())


def setting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean and standard deviation of each operating setting on the training readings."""
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    return compute_setting_moments(
        clean_telemetry(telemetry.filter(col("split") == "train"))
    )


def fit_operating_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Cluster each dataset's training settings into six regimes. Centers and statistics are saved as `regimes`."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")

    readings = clean_telemetry(telemetry.filter(col("split") == "train"))
    settings = readings.select(
        "dataset", F.slice("channels", 1, len(SETTING_COLUMNS)).alias("channels")
    ).checkpoint()
    regimes = fit_regimes(settings, seed=seed)
    regimes.write.mode("overwrite").parquet(f"{output_dir}/regimes")

    return regimes.select(
        "*", posexplode("regime_centers").alias("regime_id", "center")
    ).select(
        "dataset",
        "regime_id",
        "center",
        get("regime_readings", "regime_id").alias("readings"),
        get("regime_costs", "regime_id").alias("cost"),
    )


def refine_operating_regimes(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Refine the deployed regime centers with Lloyd iterations over all current readings, preserving regime IDs.

    `readings` is the cluster size in the last iteration, and `moved` is the distance from the deployed center.
    """
    ensure_checkpoint_dir(spark)
    readings = clean_telemetry(spark.read.parquet(f"{data_dir}/telemetry.parquet"))
    models = select_serving_models(
        spark.read.parquet(f"{data_dir}/checkpoints.parquet")
    )

    deployed_centers = dict(models.select("dataset", "regime_centers").collect())
    tree = build_tree(
        build_weighted_points(readings, models).drop("point_id"), len(deployed_centers)
    )
    centers, totals = {
        dataset: np.array([initial]) for dataset, initial in deployed_centers.items()
    }, {}
    for _ in range(iterations):
        totals = tree.lloyd_pass(centers)
        centers = {
            dataset: update_centers(centers[dataset], dataset_totals)
            for dataset, dataset_totals in totals.items()
        }

    refined_rows = [
        (
            dataset,
            index,
            center,
            int(dataset_totals[0, index, 0]),
            math.dist(center, deployed_centers[dataset][index]),
        )
        for dataset, dataset_totals in totals.items()
        for index, center in enumerate(centers[dataset][0].tolist())
    ]
    return spark.createDataFrame(
        refined_rows,
        "dataset string, regime_id int, center array<double>, readings bigint, moved double",
    )


def assign_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to the regime with the nearest center in its dataset's current model checkpoint."""
    readings = clean_telemetry(spark.read.parquet(f"{data_dir}/telemetry.parquet"))
    models = select_serving_models(
        spark.read.parquet(f"{data_dir}/checkpoints.parquet")
    )
    return with_regimes(readings, models).select(
        *READING_KEY, "operating_regime", "squared_distance"
    )


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each reading into the 24 model features, using its dataset's current model checkpoint."""
    readings = clean_telemetry(spark.read.parquet(f"{data_dir}/telemetry.parquet"))
    models = select_serving_models(
        spark.read.parquet(f"{data_dir}/checkpoints.parquet")
    )
    return with_features(readings, models).select(
        *READING_KEY, "operating_regime", "features"
    )


def validate_sensor_statistics(statistics: DataFrame) -> DataFrame:
    """Validate that reloaded statistics have all required columns and each sensor once per regime with finite values."""
    require_columns(statistics.columns, SENSOR_STATISTICS_COLUMNS, "sensor statistics")
    is_finite = (F.abs("mean") < math.inf) & (F.abs("std") < math.inf)
    invalid_row = (
        statistics.groupBy("dataset", "operating_regime")
        .agg(
            sort_array(collect_list(when(is_finite, col("sensor_no")))).alias("sensors")
        )
        .filter(col("sensors") != sequence(lit(1), lit(len(SENSOR_COLUMNS))))
        .first()
    )
    if invalid_row:
        regime = f"regime {invalid_row.operating_regime} of {invalid_row.dataset}"
        raise ValueError(
            f"{regime} needs sensors 1 to {len(SENSOR_COLUMNS)}, once each and with finite values"
        )
    return statistics.withColumn("std", usable_scale(col("std"))).select(
        *SENSOR_STATISTICS_COLUMNS
    )


def regime_sensor_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each sensor's mean and standard deviation per deployed regime on the training readings.

    The statistics are written to `sensor_statistics`, then read back, validated and returned.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    models = select_serving_models(
        spark.read.parquet(f"{data_dir}/checkpoints.parquet")
    )

    statistics = compute_sensor_moments(
        clean_telemetry(telemetry.filter(col("split") == "train")), models
    )
    statistics.write.mode("overwrite").parquet(f"{output_dir}/sensor_statistics")
    return validate_sensor_statistics(
        spark.read.parquet(f"{output_dir}/sensor_statistics")
    )
