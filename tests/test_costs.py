"""Test that expensive jobs limit storage, shuffle and compute costs while matching unoptimized results."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit, when

from tests.support import assert_same_rows, write_tables
from tests.test_training import FAST_TRAINING_SETTINGS, make_small_fleet
from wearline.operators import boosting, histories, regressor
from wearline.operators.histories import clean_telemetry
from wearline.operators.scoring import normalize, select_serving_models, with_features
from wearline.plans import telemetry, training, windows
from wearline.sources.storage import ensure_checkpoint_dir


def get_shuffle_columns(df, capsys):
    """Return the input columns of each shuffle Exchange in the physical plan."""
    df.explain("formatted")
    return re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out, re.MULTILINE
    )


def load_labelled_readings(spark, base_dir):
    data_dir = write_tables(
        base_dir, **make_small_fleet("FD001", train_engines=3, test_engines=1)
    )
    tables = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("telemetry", "rul_sidecar")
    )
    return training.label_and_assign_roles(*tables, FAST_TRAINING_SETTINGS)


def capture_checkpoint_role_counts(spark, monkeypatch):
    """Patch DataFrame.checkpoint and return a list that records row counts by role for each readings checkpoint."""
    dataframe_cls = type(spark.range(0))
    role_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_count_roles(df):
        df = original_checkpoint(df)
        if {"role", "channels"} <= set(df.columns):
            role_counts.append(dict(df.groupBy("role").count().collect()))
        return df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_count_roles)
    return role_counts


def test_retraining_checkpoints_each_split_separately(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, **make_small_fleet("FD001", train_engines=3, test_engines=2)
    )
    role_counts = capture_checkpoint_role_counts(spark, monkeypatch)
    summary = training.scheduled_retrain(
        spark, data_dir, settings=training.TrainingSettings(epochs=1)
    ).first()
    assert [list(counts) for counts in role_counts] == [["train"], ["val"], ["test"]]
    assert (
        role_counts[0]["train"] + role_counts[1]["val"],
        role_counts[2]["test"],
    ) == (190 + 191 + 192, 2 * 60)
    assert (summary.fit_windows, summary.test_windows) == (135 + 136 + 137, 2 * 5)


def test_boosting_materializes_windows_once_and_masked_estimates_match_full_traversal(
    spark, tmp_path, monkeypatch
):
    ensure_checkpoint_dir(spark)
    row_id = col("id")
    examples_df = spark.range(400).select(
        when(row_id < 300, "train").otherwise("val").alias("role"),
        row_id.alias("unit_nr"),
        row_id.alias("end_cycle"),
        array(*[(row_id % modulus).cast("float") for modulus in (3, 7, 11, 1)]).alias(
            "inputs"
        ),
        (row_id % 3 * 20 + row_id % 7 * 5 + row_id % 11).alias("rul_capped"),
    )
    booster = boosting.Booster(examples_df, {"train": 300, "val": 100}, str(tmp_path))
    checkpoint_calls = []
    monkeypatch.setattr(
        type(examples_df), "checkpoint", lambda df: checkpoint_calls.append(df) or df
    )
    first_metrics, second_metrics = (
        booster.grow(2, depth=2, shrinkage=0.3, seed=1) for _ in range(2)
    )
    assert (
        not checkpoint_calls
        and second_metrics[-1]["val_rmse"] < first_metrics[-1]["val_rmse"]
    )

    parameters = booster.parameters(4)
    fill_values = [1.0, 3.0, 5.0, 9.0]
    masks = np.eye(4, dtype=bool)
    inputs = np.float32([row.inputs for row in examples_df.collect()])
    expected = [
        boosting.estimate(parameters, np.where(mask, np.float32(fill_values), inputs))
        for mask in (False, *masks)
    ]
    assert np.array_equal(
        boosting.estimate_masked(parameters, inputs, masks, fill_values),
        np.hstack(expected),
    )


def test_trials_share_one_shuffle_of_raw_readings(spark, tmp_path, capsys):
    def replicate_per_trial(df):
        return training.add_trial_prefix(
            df.withColumn("name", explode(lit(["a", "b"]))), col("name")
        )

    labelled_df = load_labelled_readings(spark, tmp_path).checkpoint()
    stats_df = training.fit_training_statistics(
        labelled_df, training.TrainingSettings(normalization="none")
    )
    examples_df, counts = training.build_training_examples(
        labelled_df,
        replicate_per_trial(stats_df),
        FAST_TRAINING_SETTINGS,
        0,
        replicate_per_trial,
    )
    (shuffle_columns,) = [
        columns
        for columns in get_shuffle_columns(examples_df, capsys)
        if re.search("channels|features", columns)
    ]
    assert "features" not in shuffle_columns and "name" not in shuffle_columns
    assert dict(examples_df.groupBy("dataset").count().collect()) == {
        "a/FD001": 408,
        "b/FD001": 408,
    }
    assert sum(counts["b/FD001"].values()) == 408


def test_numpy_normalization_matches_column_expressions(spark, awkward_dir):
    models_df = select_serving_models(
        spark.read.parquet(f"{awkward_dir}/checkpoints.parquet")
    )
    readings_df = with_features(
        clean_telemetry(spark.read.parquet(f"{awkward_dir}/telemetry.parquet")),
        models_df,
    )
    rows = readings_df.select(
        "dataset", "channels", "operating_regime", "features"
    ).collect()
    assert rows
    for model in models_df.collect():
        if dataset_rows := [row for row in rows if row.dataset == model.dataset]:
            regimes, features = normalize(
                model, np.array([row.channels for row in dataset_rows])
            )
            assert regimes.tolist() == [row.operating_regime for row in dataset_rows]
            assert np.array_equal(features, [row.features for row in dataset_rows])


def test_epoch_processes_one_shard_per_batch(spark, monkeypatch):
    shard_bytes = np.ones(
        (training.SHARD_WINDOWS, regressor.INPUTS + 1), np.float32
    ).tobytes()
    shards_df = spark.createDataFrame(
        [("a", "val", shard_bytes)] * 4, "dataset string, role string, examples binary"
    )
    original_sum_arrays = training.sum_arrays
    original_conf = [spark.conf.get(key) for key in training.SHARD_BATCH_CONF]

    def sum_arrays_with_batch_count(df, batch_fn, values):
        return original_sum_arrays(
            df, lambda batch: [*batch_fn(batch), ("batches", np.ones(1))], values
        )

    monkeypatch.setattr(training, "sum_arrays", sum_arrays_with_batch_count)
    totals = training.run_epoch(
        shards_df.coalesce(1), {"a": regressor.initialize_parameters(1, 0)}, ()
    )
    assert (totals["batches"][0], totals["val:a"][0]) == (4, 4 * training.SHARD_WINDOWS)
    assert [spark.conf.get(key) for key in training.SHARD_BATCH_CONF] == original_conf


def test_multi_output_system_matches_stacked_jacobian_normal_equations():
    rng = np.random.default_rng(0)
    shapes = [(regressor.INPUTS,), (3, regressor.UNITS), (3, 12), (3,)]
    inputs, unit_grads, readout_grads, errors = (
        rng.normal(size=(200, *shape)).astype(np.float32) for shape in shapes
    )
    inputs[:, 5:20] = 0
    weight_grads = (unit_grads[..., None] * inputs[:, None, None]).reshape(600, -1)
    jacobian = np.hstack(
        [weight_grads, readout_grads.reshape(600, -1)], dtype=np.float64
    )

    system = regressor._build_multi_output_system(
        inputs, unit_grads, readout_grads, errors
    )
    assert np.tril(system[:-1]) == pytest.approx(
        np.tril(jacobian.T @ jacobian), abs=1e-3
    )
    assert system[-1] == pytest.approx(errors.ravel() @ jacobian, abs=1e-3)


def test_block_summary_counts_distinct_cycles_without_object_hash_aggregate(
    spark, capsys
):
    cycles = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 4095, 4096, 2**63 - 1]
    rows = (
        [(1, cycle) for cycle in cycles * 2]
        + [(2, cycle) for cycle in range(200)]
        + [(3, None)]
    )
    blocks_df = histories.summarize_history_blocks(
        spark.createDataFrame(rows, "unit bigint, time_in_cycles bigint"), ["unit"]
    )
    blocks_df.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out
    boundary_rows = [
        (1, block, cycles[0], cycles[-1], len(cycles))
        for block in (-(2**51), -1, 0, 1, 2**51 - 1)
    ]
    assert set(map(tuple, blocks_df.collect())) == {
        *boundary_rows,
        (2, 0, 0, 199, 200),
        (3, None, None, None, 0),
    }


def test_readings_are_cleaned_and_labelled_in_one_shuffle(spark, tmp_path, capsys):
    assert (
        sum(
            "channels" in columns
            for columns in get_shuffle_columns(
                load_labelled_readings(spark, tmp_path), capsys
            )
        )
        == 1
    )


@pytest.mark.parametrize("most_rows", [histories.MAX_BLOCK_ROWS, 1])
def test_block_cleaning_matches_clean_telemetry_and_deduplicates_oversized_blocks(
    spark, awkward_dir, monkeypatch, most_rows
):
    monkeypatch.setattr(histories, "MAX_BLOCK_ROWS", most_rows)
    raw_df = spark.read.parquet(f"{awkward_dir}/telemetry.parquet")
    complete_df = histories.select_complete_rows(raw_df.unionAll(raw_df))
    expected = clean_telemetry(raw_df).select(*complete_df.columns).collect()
    assert_same_rows(
        histories.drop_superseded(complete_df).select(*complete_df.columns).collect(),
        expected,
    )
    assert (complete_df.count() == len(expected)) == (most_rows == 1)


def test_stored_windows_use_under_ten_percent_of_raw_size(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **make_small_fleet("FD001", train_engines=15, test_engines=0)
    )
    count = windows.build_training_windows(spark, data_dir, str(tmp_path)).count()
    assert count == 15 * 135 + 105
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("windows/*/*/*.parquet"))
        < count * 56 * 24 * 4 / 10
    )


def test_merge_shuffles_readings_once_and_writes_one_file_per_bucket(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_tables(tmp_path / "data", **make_small_fleet("FD001"))
    original_write = telemetry.write_by_engine
    shuffle_counts = []

    def count_shuffles_and_write(readings, version_dir, rebalance=True):
        shuffle_counts.append(
            rebalance
            + sum(
                "channels" in columns
                for columns in get_shuffle_columns(readings, capsys)
            )
        )
        original_write(readings, version_dir, rebalance)

    monkeypatch.setattr(telemetry, "write_by_engine", count_shuffles_and_write)
    row_counts = [
        telemetry.update_labels(spark, data_dir, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert shuffle_counts == [1, 1] and row_counts == [6 * 190 + 15 + 8 * 60] * 2
    assert {
        len(list(bucket.glob("*.parquet")))
        for bucket in tmp_path.glob("labelled/version=*/bucket=*")
    } == {1}


def test_rolling_features_shuffle_raw_channels_once(spark, awkward_dir, capsys):
    shuffles = get_shuffle_columns(windows.window_features(spark, awkward_dir), capsys)
    (shuffle_columns,) = [
        columns
        for columns in shuffles
        if re.search("channels|features|valueWithMax", columns)
    ]
    assert "channels" in shuffle_columns and "features" not in shuffle_columns
