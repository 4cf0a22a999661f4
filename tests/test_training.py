"""Tests for the training jobs, evaluated on held-out engines."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    history,
    run_sql,
    session_settings,
    write_tables,
)
from wearline.operators.scoring import select_serving_models
from wearline.plans import experiments, fleet, inference, sql, training
from wearline.plans.training import TrainingSettings

FAST_TRAINING_SETTINGS = TrainingSettings(epochs=8, patience=3)
RUN_TIME = datetime(2025, 3, 31, 2)
WINDOWS_SQL = """-- uses: rul_labels
    SELECT dataset, split, unit_nr, time_in_cycles AS cycle, rul_capped AS target FROM rul_labels
    QUALIFY row_number() OVER (PARTITION BY dataset, split, unit_nr ORDER BY time_in_cycles) >= 56"""


def query_windows(data_dir):
    return run_sql(data_dir, sql.with_dependencies(WINDOWS_SQL))


def mean_baseline_errors(data_dir):
    """Return the test MAE per dataset of a baseline that always predicts the mean training target."""
    windows = query_windows(data_dir).df().dropna()
    means = windows[windows.split == "train"].groupby("dataset").target.mean()
    test = windows[windows.split == "test"]
    return (test.target - test.dataset.map(means)).abs().groupby(test.dataset).mean()


def assert_beats_mean_baseline(predictions_df, data_dir):
    labelled = predictions_df.toPandas().dropna()
    mae_by_dataset = (
        (labelled.predicted_rul - labelled.actual_rul)
        .abs()
        .groupby(labelled.dataset)
        .mean()
    )
    assert (
        mae_by_dataset <= 0.7 * mean_baseline_errors(data_dir)
    ).all(), mae_by_dataset


def load_serving_models(spark, storage_dir):
    return (
        select_serving_models(spark.read.parquet(f"{storage_dir}/models/*/*"))
        .orderBy("dataset")
        .collect()
    )


def make_small_fleet(dataset, train_engines=6, test_engines=8):
    telemetry = [
        row
        for unit in range(train_engines)
        for row in history(dataset, "train", unit, range(190 + unit))
    ]
    rul_by_unit = {unit: unit * 37 % 140 for unit in range(test_engines)}
    telemetry += [
        row
        for unit, rul in rul_by_unit.items()
        for row in history(dataset, "test", unit, range(60), rul)
    ]
    return {
        "telemetry": telemetry,
        "rul_sidecar": [
            {"dataset": dataset, "unit_nr": unit, "rul": rul}
            for unit, rul in rul_by_unit.items()
        ],
    }


def test_default_model_beats_mean_baseline_and_applies_early_stopping(
    spark, tmp_path, sample_dir
):
    predictions_df = training.train_rul_model(spark, sample_dir, str(tmp_path))
    expected = (
        query_windows(sample_dir)
        .filter("split = 'test'")
        .select("dataset, unit_nr, cycle, target")
        .fetchall()
    )
    assert_same_rows(predictions_df.drop("predicted_rul").collect(), expected)
    assert_beats_mean_baseline(predictions_df, sample_dir)

    models = load_serving_models(spark, tmp_path)
    replayed_runs = sorted(
        experiments.early_stopping_replay(
            spark, f"{tmp_path}/experiments", [25]
        ).collect()
    )
    for run, model in zip(replayed_runs, models, strict=True):
        assert (run.best_epoch, run.best_val_mae) == (model.best_epoch, model.val_mae)
        assert run.last_epoch == len(model.history) == min(model.best_epoch + 25, 150)
    best_runs = experiments.best_run_per_dataset(
        spark, f"{tmp_path}/experiments"
    ).collect()
    assert (
        sum(
            run.context_length == 56 and run.test_mae <= run.test_rmse
            for run in best_runs
        )
        == 4
    )


def test_model_depends_only_on_its_own_training_engines(spark, tmp_path):
    isolated_tables = make_small_fleet("FD001")
    mixed_telemetry = (
        make_small_fleet("FD001", test_engines=2)["telemetry"]
        + make_small_fleet("FD002", 3)["telemetry"]
    )
    isolated_dir = write_tables(tmp_path / "a", **isolated_tables)
    mixed_dir = write_tables(tmp_path / "b", telemetry=mixed_telemetry[::-1])
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    training.train_rul_model(
        spark, isolated_dir, isolated_dir, settings=FAST_TRAINING_SETTINGS
    )
    with session_settings(spark, shuffle_conf):
        training.train_rul_model(
            spark, mixed_dir, mixed_dir, settings=FAST_TRAINING_SETTINGS
        )
    isolated_model, mixed_model = (
        load_serving_models(spark, f"{tmp_path}/{name}")[0] for name in "ab"
    )
    assert np.array_equal(isolated_model.parameters, mixed_model.parameters)


def test_training_and_serving_tolerate_extreme_outliers(spark, tmp_path):
    tables = make_small_fleet("FD002")
    for unit in range(6):
        outlier_row = [
            row
            for row in tables["telemetry"]
            if (row["split"], row["unit_nr"]) == ("train", unit)
        ][100]
        outlier_row |= {"sensor_2": 1e41, "sensor_3": 1e60, "sensor_5": 1.7e308}
    data_dir = write_tables(tmp_path, **tables)
    predictions_df = training.train_rul_model(
        spark, data_dir, settings=FAST_TRAINING_SETTINGS
    )
    assert predictions_df.where(col("predicted_rul").between(0, 125)).count() == 8 * 5
    assert_beats_mean_baseline(predictions_df, data_dir)


def test_retrained_model_flags_worn_engine_when_another_dataset_fails(
    spark, tmp_path, monkeypatch, caplog
):
    tables = make_small_fleet("FD001")
    tables["telemetry"] += make_small_fleet("FD002", 2, test_engines=1)["telemetry"]
    data_dir = write_tables(tmp_path / "data", **tables)
    original_step = training.NetworkOptimizer.step

    def diverge_on_second_dataset(optimizer, train, system):
        return original_step(
            optimizer,
            train,
            system * np.nan if optimizer.run.name == "FD002" else system,
        )

    monkeypatch.setattr(training.NetworkOptimizer, "step", diverge_on_second_dataset)
    decisions = sorted(
        training.retrained_fleet_triage(spark, data_dir, str(tmp_path)).collect()
    )
    worn = decisions[0]
    healthy = decisions[3]
    failed = decisions[-1]
    assert (worn.run_tag, worn.latest_cycle, worn.priority, healthy.anomaly) == (
        "20250331_020000",
        59,
        "HIGH",
        False,
    )
    assert [value for value in failed if value is not None] == [
        "FD002",
        0,
        "Prediction failed: no_model",
        "no_model",
    ]
    assert "Training of FD002 failed" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/decisions").count() == 9


def test_prediction_intervals_meet_coverage_and_width_bounds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, **make_small_fleet("FD001", train_engines=15, test_engines=200)
    )
    pdf = training.rul_interval_model(
        spark, data_dir, settings=TrainingSettings(epochs=20)
    ).toPandas()
    assert len(pdf) == 200 and (pdf.latest_cycle == 59).all()
    assert (
        pdf.rul_low.between(0, pdf.rul_median)
        & pdf.rul_high.between(pdf.rul_median, 125)
    ).all()
    assert (
        0.65
        <= pdf.actual_rul.between(pdf.rul_low - 0.5, pdf.rul_high + 0.5).mean()
        <= 0.95
    )
    assert (pdf.rul_high - pdf.rul_low).mean() <= 50 and (
        pdf.rul_median - pdf.actual_rul
    ).abs().mean() <= 18


def test_context_lengths_are_compared_on_the_same_windows(spark, tmp_path):
    data_dir = write_tables(tmp_path, **make_small_fleet("FD001"))
    short, long = sorted(
        training.context_length_search(
            spark, data_dir, str(tmp_path), settings=FAST_TRAINING_SETTINGS
        ).collect()
    )
    assert (
        short.context_length,
        long.context_length,
        short.test_windows,
        long.test_windows,
    ) == (36, 56, 8 * 5, 8 * 5)
    assert short.selected == (short.val_mae <= long.val_mae) != long.selected
    assert (
        max(short.test_mae, long.test_mae)
        <= 0.7 * mean_baseline_errors(data_dir)["FD001"]
    )
    comparison_df = experiments.run_config_comparison(spark, f"{tmp_path}/experiments")
    assert_same_rows(
        comparison_df.select("context_length", "min_val_mae").collect(),
        [(36.0, short.val_mae), (56.0, long.val_mae)],
    )


def test_retraining_resumes_after_interruption_and_keeps_old_versions(
    spark, tmp_path, monkeypatch, caplog
):
    tables = make_small_fleet("FD001")
    tables["telemetry"] += (
        make_small_fleet("FD002", 2, test_engines=0)["telemetry"]
        + make_small_fleet("FD003", 1)["telemetry"]
    )
    data_dir = write_tables(tmp_path / "data", **tables)
    storage = str(tmp_path)
    original_add_small_file = training.add_small_file

    def interrupt_second_model_write(session, rows, path):
        if "best_model_" in path and list(tmp_path.glob("models/*/*/*.parquet")):
            Path(path).parent.mkdir(parents=True)
            Path(path).with_name(".model.parquet.draft").write_text(
                "a deliberately broken file, made up for this test"
            )
            raise InterruptedError
        original_add_small_file(session, rows, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training, "add_small_file", interrupt_second_model_write)
        training.scheduled_retrain(
            spark, data_dir, storage, RUN_TIME, settings=FAST_TRAINING_SETTINGS
        )
    assert len(load_serving_models(spark, storage)) == 1
    progress_df = spark.read.parquet(f"{storage}/progress").where(
        col("best_model.parameters").isNotNull()
    )
    assert {
        row.dataset for row in progress_df.collect() if row.metrics["val_mae"] > 0
    } == {"FD001", "FD002"}
    assert (
        "FD002 has no processed test set" in caplog.text
        and "FD003 has no processed val set" in caplog.text
    )

    tested, untested = summary = sorted(
        training.retrain(
            spark, storage, RUN_TIME, settings=FAST_TRAINING_SETTINGS
        ).collect()
    )
    assert tested[1:5] == (
        "20250331_020000",
        "models/FD001/best_model_FD001_20250331_020000",
        6 * 135 + 15,
        8 * 5,
    )
    assert tested.test_loss <= tested.test_mae <= tested.test_rmse
    assert (untested.dataset, untested.test_windows, untested.test_mae) == (
        "FD002",
        0,
        None,
    )
    assert inference.evaluate_models(
        spark, data_dir, storage
    ).first().mae == pytest.approx(tested.test_mae, abs=1e-4)

    run_log_count = spark.read.parquet(f"{storage}/experiments/run_log.parquet").count()
    assert_same_rows(
        training.retrain(
            spark, storage, RUN_TIME, settings=FAST_TRAINING_SETTINGS
        ).collect(),
        summary,
    )
    assert (
        spark.read.parquet(f"{storage}/experiments/run_log.parquet").count()
        == run_log_count
    )

    training.retrain(
        spark, storage, datetime(2025, 4, 1, 2), ["FD001"], TrainingSettings(epochs=1)
    )
    assert [model.run_tag[:8] for model in load_serving_models(spark, storage)] == [
        "20250401",
        "20250331",
    ]
    assert len(list(tmp_path.glob("models/FD001/*"))) == 2
    with pytest.raises(FileNotFoundError, match="FD003/val"):
        training.retrain(spark, storage, RUN_TIME, ["FD003"])

    last_windows_df = inference.batch_inference(
        spark, data_dir, model_dir=storage
    ).where(col("cycle") == 59)
    fleet_scores = (
        fleet.fleet_scoring(spark, data_dir, model_dir=storage)
        .select("unit_nr", "predicted_rul")
        .collect()
    )
    assert_same_rows(
        fleet_scores,
        last_windows_df.select("unit_number", "predicted_rul").collect(),
        tolerance=1e-4,
    )


def test_robust_linear_fit_is_near_optimal(spark, sample_dir):
    windows = (
        run_sql(sample_dir, sql.load_statement("window_features"))
        .filter("split = 'train'")
        .df()
    )
    fits = training.robust_linear_rul_fit(spark, sample_dir).collect()
    assert len(fits) == 4
    for fit in fits:
        rows = windows[windows.dataset == fit.dataset]
        x = np.column_stack(
            [np.stack(rows.means), np.stack(rows.lasts), np.ones(len(rows))]
        )
        y = np.minimum(
            rows.groupby("unit_nr").end_cycle.transform("max") - rows.end_cycle, 125
        ).to_numpy()
        weight_decay = np.append(np.full(48, 5e-5), 0)

        def huber_objective(weights):
            errors = np.abs(x @ weights - y)
            return (
                np.where(errors < 1, errors**2 / 2, errors - 0.5).mean()
                + weight_decay @ weights**2 / 2
            )

        reference_weights = np.zeros(49)
        for _ in range(400):
            weighted_xt = (
                x.T / np.maximum(np.abs(x @ reference_weights - y), 1) / len(y)
            )
            reference_weights = np.linalg.solve(
                weighted_xt @ x + np.diag(weight_decay), weighted_xt @ y
            )
        fitted_weights = np.append(fit.coefficients, fit.intercept)
        assert (fit.examples, fit.objective, fit.mae) == pytest.approx(
            (
                len(y),
                huber_objective(fitted_weights),
                np.abs(x @ fitted_weights - y).mean(),
            )
        )
        assert fit.objective <= 1.0002 * huber_objective(reference_weights)
