"""Test that versioned tables commit atomically and jobs modify only their own output directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, explode, lit

from tests.support import read_all_versions, assert_same_rows
from wearline.plans.telemetry import clean_readings
from wearline.sources.storage import (
    compact_versions,
    ensure_checkpoint_dir,
    find_csv_sets,
    list_committed_versions,
    new_scratch_dir,
    next_version,
)


def test_rerun_overwrites_output_and_preserves_unrelated_files(
    spark, tmp_path, awkward_dir
):
    (tmp_path / "notes.txt").write_text("not ours")
    for _ in range(2):
        clean_readings(spark, awkward_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 6
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_uncommitted_version_is_neither_read_nor_reused(spark, tmp_path):
    assert (
        list_committed_versions(spark, f"{tmp_path}/absent"),
        next_version(spark, f"{tmp_path}/absent"),
    ) == ([], 0)
    for num_rows in (3, 5):
        spark.range(num_rows).write.parquet(
            f"{tmp_path}/version={next_version(spark, str(tmp_path))}"
        )
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert (
        read_all_versions(spark, str(tmp_path)).count(),
        next_version(spark, str(tmp_path)),
    ) == (3, 2)


def test_compaction_supersedes_source_versions_once_committed(spark, tmp_path):
    for version in ("0", "1", "2", "0-1", "0-2", "3", "10", "3-10"):
        (tmp_path / f"version={version}").mkdir()
        if version != "3-10":
            (tmp_path / f"version={version}" / "_SUCCESS").touch()
    active_versions = [
        Path(version_dir).name
        for version_dir in list_committed_versions(spark, str(tmp_path))
    ]
    assert active_versions == ["version=0-2", "version=3", "version=10"]


def test_compaction_preserves_max_per_key_and_bounds_version_count(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    for version in range(24):
        updates = create_map(lit("rising"), lit(version), lit("falling"), lit(-version))
        spark.range(0, 1, numPartitions=1).select(explode(updates)).write.parquet(
            f"{tmp_path}/version={version}"
        )
        compact_versions(spark, str(tmp_path), get_max_per_key)
    assert_same_rows(
        get_max_per_key(read_all_versions(spark, str(tmp_path))).collect(),
        [("rising", 23), ("falling", 0)],
    )
    assert len(list_committed_versions(spark, str(tmp_path))) <= 12


def test_find_csv_sets_handles_edge_case_partition_values(spark, tmp_path):
    df = spark.createDataFrame(
        [("007", 1), ("a/b", 1), ("", 1), ("50% x", 1)], "key string, value int"
    )
    df.write.partitionBy("key").csv(f"{tmp_path}/sets", header=True)
    (tmp_path / "sets" / "rows_single.csv").write_text("value\n1\n")
    paths_by_key = find_csv_sets(
        spark, f"{tmp_path}/sets", ["key"], r"rows_(?P<key>.+)\.csv"
    )
    assert list(paths_by_key) == [("",), ("007",), ("50% x",), ("a/b",), ("single",)]
    assert all(
        spark.read.csv(path, "value int", header=True).count() == 1
        for path in paths_by_key.values()
    )


def make_fake_session(master, conf, checkpoint_dirs):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: next(iter(checkpoint_dirs), None)
    )
    context.setCheckpointDir = checkpoint_dirs.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_and_scratch_dirs_use_configured_path():
    checkpoint_dirs = []
    scratch_dir = new_scratch_dir(
        make_fake_session("yarn", {"spark.checkpoint.dir": "/shared"}, checkpoint_dirs)
    )
    assert scratch_dir.startswith("/shared/") and checkpoint_dirs == ["/shared"]


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert Path(ensure_checkpoint_dir(make_fake_session("local[2]", {}, []))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_fake_session("yarn", {}, []))
