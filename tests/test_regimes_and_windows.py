"""Tests for operating regimes, normalization statistics and training windows."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, create_map, explode, lit, when

from tests.support import (
    to_arrow_table,
    assert_same_rows,
    checkpoint,
    history,
    make_reading,
    run_sql,
    write_tables,
)
from wearline.operators.histories import clean_telemetry
from wearline.operators.scoring import validate_models, with_features
from wearline.plans import regimes, sql, telemetry, windows
from wearline.schema import MissingColumnsError, NoDataError


def squared_distances(points, centers):
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def reference_normalize(statistics, channels):
    """Compute the expected regime IDs and normalized features with NumPy."""
    means = np.array(statistics["sensor_means"])
    stds = np.array(statistics["sensor_stds"])
    settings = (channels[:, :3] - statistics["op_mean"]) / statistics["op_std"]
    regime_ids = squared_distances(settings, statistics["regime_centers"]).argmin(
        axis=1
    )
    sensors = (channels[:, 3:] - means[regime_ids]) / np.where(stds < 1e-8, 1, stds)[
        regime_ids
    ]
    return regime_ids, np.hstack([settings, sensors])


def brute_force_min_cost(points, n_clusters, n_init=20):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < n_clusters:
            sq_dists = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, points[rng.choice(len(points), p=sq_dists / sq_dists.sum())]]
            )
        previous_labels, labels = None, squared_distances(points, centers).argmin(
            axis=1
        )
        while not np.array_equal(previous_labels, labels):
            centers = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            previous_labels, labels = labels, squared_distances(points, centers).argmin(
                axis=1
            )
        costs.append(squared_distances(points, centers).min(axis=1).sum())
    return min(costs)


def test_fitted_regime_cost_is_within_five_percent_of_reference_kmeans(
    spark, tmp_path, sample_dir
):
    fitted = sorted(
        regimes.fit_operating_regimes(spark, sample_dir, str(tmp_path)).collect()
    )
    assert_same_rows(regimes.fit_operating_regimes(spark, sample_dir).collect(), fitted)
    saved = {
        row.dataset: row for row in spark.read.parquet(f"{tmp_path}/regimes").collect()
    }

    readings = (
        run_sql(sample_dir, sql.load_statement("clean_readings"))
        .filter("split = 'train'")
        .df()
    )
    for dataset, rows in readings.groupby("dataset"):
        settings = np.stack(rows.channels)[:, :3]
        points = (settings - settings.mean(axis=0)) / np.where(
            settings.std(axis=0) < 1e-8, 1, settings.std(axis=0)
        )
        dataset_regimes = [row for row in fitted if row.dataset == dataset]
        centers = [row.center for row in dataset_regimes]
        assert (
            len(centers) == 6
            and centers == sorted(centers) == saved[dataset].regime_centers
        )

        regime_ids = squared_distances(points, centers).argmin(axis=1)
        for row in dataset_regimes:
            members = points[regime_ids == row.regime_id]
            assert (row.readings, row.cost) == pytest.approx(
                (len(members), ((members - row.center) ** 2).sum())
            )
            assert np.linalg.norm(members.mean(axis=0) - row.center) <= 0.05
        assert (
            sum(row.cost for row in dataset_regimes)
            <= 1.05 * brute_force_min_cost(points, 6) + 1e-6
        )


def test_fit_regimes_handles_low_cardinality_settings_and_rare_regimes(spark):
    row_id = col("id")
    rare_setting = when(row_id == 7, 1e4).otherwise(row_id % 5 + row_id / 1e6)
    first_settings = create_map(
        lit("one"), lit(5.0), lit("three"), row_id % 3, lit("rare"), rare_setting
    )
    readings = (
        spark.range(30_000)
        .select(explode(first_settings).alias("dataset", "setting"))
        .withColumn("channels", array("setting", lit(0.0), lit(5.0)))
    )
    regime_sizes = dict(
        regimes.fit_regimes(readings).select("dataset", "regime_readings").collect()
    )
    assert regime_sizes == {
        "one": [30_000],
        "three": [10_000] * 3,
        "rare": [6000, 6000, 5999, 6000, 6000, 1],
    }


def test_std_defaults_to_one_for_large_constant_setting(spark):
    channels = array(lit(1e15 / 7), lit(0.1), col("id"))
    readings = spark.range(0, 1001, numPartitions=7).select(
        lit("D").alias("dataset"), channels.alias("channels")
    )
    statistics = sorted(regimes.compute_setting_moments(readings).collect())
    assert [(row.mean, row.std) for row in statistics[:2]] == [(1e15 / 7, 1), (0.1, 1)]


def test_spark_normalization_matches_numpy_reference(spark):
    identity_stats = {
        "n_regimes": 1,
        "op_mean": [0.0] * 3,
        "op_std": [1.0] * 3,
        "regime_centers": [[0.0] * 3],
        "sensor_means": [[0.0] * 21],
        "sensor_stds": [[1.0] * 21],
    }
    statistics = {
        "FD001": checkpoint("FD001"),
        "FD002": checkpoint("FD002", **identity_stats),
    }
    models = spark.createDataFrame(to_arrow_table("checkpoints", statistics.values()))
    rows = history("FD001", "test", 1, range(20)) + history(
        "FD002", "test", 1, range(3)
    )
    for row in with_features(
        clean_telemetry(spark.createDataFrame(to_arrow_table("telemetry", rows))),
        models,
    ).collect():
        regime_ids, features = reference_normalize(
            statistics[row.dataset], np.array([row.channels])
        )
        assert (row.operating_regime, row.features) == (
            regime_ids[0],
            features[0].tolist(),
        )
        assert (row.features == row.channels) == (row.dataset == "FD002")


@pytest.mark.parametrize(
    "damage",
    [
        {"op_mean": None, "op_std": None},
        {"sensor_means": [[0.0] * 21]},
        {"regime_centers": [[0.0] * 3, [0.0] * 3, [0.0]]},
        {"op_mean": [0.0, None, 0.0]},
    ],
)
def test_rejects_malformed_statistics(spark, damage):
    checkpoints = spark.createDataFrame(
        to_arrow_table("checkpoints", [checkpoint("FD001", **damage)])
    )
    assert tuple(
        validate_models(checkpoints).select("valid", "faulty_fields").first()
    ) == (False, list(damage))
    with pytest.raises(MissingColumnsError, match=", ".join(damage)):
        validate_models(checkpoints.drop(*damage))


def test_sensor_statistics_validation_rejects_missing_sensor(spark, awkward_dir):
    statistics = regimes.regime_sensor_stats(spark, awkward_dir)
    with pytest.raises(ValueError, match="needs sensors 1 to 21"):
        regimes.validate_sensor_statistics(statistics.where(col("sensor_no") != 4))


def test_windows_are_normalized_with_train_role_statistics_only(
    spark, tmp_path, awkward_dir
):
    windows_df = windows.build_training_windows(spark, awkward_dir, str(tmp_path))
    written_df = spark.read.parquet(f"{tmp_path}/windows").select(
        *windows_df.columns[:4], "window_values"
    )
    stored = {
        row[:4]: np.frombuffer(row.window_values, "<f4").reshape(56, 24)
        for row in written_df.collect()
    }
    statistics = {
        row.dataset: row
        for row in spark.read.parquet(f"{tmp_path}/statistics").collect()
    }
    roles = telemetry.engine_holdout_split(spark, awkward_dir).toPandas()
    readings = (
        run_sql(awkward_dir, sql.load_statement("processed_csv_reload"))
        .order("time_in_cycles")
        .df()
        .merge(roles)
    )

    assert set(statistics) == set(readings[readings.role == "train"].dataset)
    for dataset, rows in readings[readings.role == "train"].groupby("dataset"):
        regime_ids, features = reference_normalize(
            statistics[dataset], np.stack(rows.channels)
        )
        for regime in np.unique(regime_ids):
            sensors = features[regime_ids == regime, 3:]
            assert np.allclose(sensors.mean(axis=0), 0, atol=1e-6) and set(
                sensors.std(axis=0).round(6)
            ) <= {0, 1}

    expected = []
    readings_with_stats = readings[readings.dataset.isin(statistics)]
    for (dataset, split, unit, role), rows in readings_with_stats.groupby(
        ["dataset", "split", "unit_nr", "role"]
    ):
        regime_ids, features = reference_normalize(
            statistics[dataset], np.stack(rows.channels)
        )
        cycles = rows.time_in_cycles.tolist()
        targets = rows.rul_capped.to_numpy(object, na_value=None)
        for end in range(55, len(rows)):
            key = (dataset, split, int(unit), cycles[end])
            expected.append(
                (
                    *key,
                    cycles[end - 55],
                    role,
                    targets[end],
                    int(regime_ids[end]),
                    features[end].tolist(),
                )
            )
            assert np.allclose(stored[key], features[end - 55 : end + 1], rtol=1e-6)
    assert_same_rows(windows_df.collect(), expected)


def test_raises_no_data_error_when_no_window_can_be_built(spark, tmp_path):
    with pytest.raises(NoDataError, match="56 complete readings"):
        windows.build_training_windows(
            spark,
            write_tables(tmp_path, telemetry=[make_reading("FD001", "train", 1, 1)]),
        )
