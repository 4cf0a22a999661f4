"""Storage helpers for the shared checkpoint directory, versioned tables and CSV file sets.

A table that receives upserts or appends is a directory of plain Parquet subdirectories (`version=0`,
`version=1`, ...), each holding the rows added by one write. Only versions with Spark's `_SUCCESS`
marker are read, so an interrupted write leaves the table unchanged.
Concurrent writers are not supported. Old versions are never deleted.

Each version of the labels table is partitioned by engine bucket, so an update to a few
engines only scans the files in their buckets.
"""

import contextlib
import csv
import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from wearline.schema import SERVICE_ENGINE_KEY, require_columns

# A table's latest versions are compacted once it has more than this many.
MAX_VERSIONS = 12
# Matches `version=7`, or `version=0-7` for a compacted range.
VERSION_FOLDER_PATTERN = re.compile(r"/version=(\d+)(?:-(\d+))?$")
# Part of the storage layout: changing it breaks reads by engine on existing tables.
ENGINE_BUCKETS = 16
# Maximum number of keys pushed down to a scan, which checks them against each row group's Bloom filter.
MAX_PROBED_KEYS = 1000
# The partition value Spark writes for an empty string.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `checkpoint()` usable and return the shared folder that `spark.checkpoint.dir` names.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wearline-"))
    return configured_dir or sc.getCheckpointDir()


@contextlib.contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass, avoiding extra Spark jobs.

    Metrics are observed in the final stage, where Spark counts each task once regardless of retries.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    observation = Observation()
    observed_df = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return observed_df.checkpoint(), observation.get


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory, for jobs run without an output directory."""
    return f"{ensure_checkpoint_dir(spark)}/wearline-{uuid.uuid4().hex}"


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the fully qualified paths matching a glob pattern on any Hadoop-compatible file system."""
    glob_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = glob_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        glob_path
    )
    return sorted(status.getPath().toString() for status in matches or [])


def add_small_file(spark: SparkSession, rows: pa.Table, path: str) -> None:
    """Atomically write a small Arrow table to a single Parquet file, unless the file already exists.

    This does not launch a Spark job, so it is cheap enough to call in a loop.
    """
    parent_dir, _, file_name = path.rpartition("/")
    target_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
    )
    file_system = target_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.exists(target_path):
        return
    buffer = pa.BufferOutputStream()
    pq.write_table(rows, buffer)
    stream = file_system.create(temp_path)
    try:
        stream.write(buffer.getvalue().to_pybytes())
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not move {file_name} into {parent_dir}")


def move_folder(spark: SparkSession, staged_dir: str, target_dir: str) -> None:
    """Publish a directory staged by this run by renaming it to `target_dir`, which must not exist yet."""
    staged_path, target_path = map(
        spark._jvm.org.apache.hadoop.fs.Path, (staged_dir, target_dir)
    )
    if not staged_path.getFileSystem(spark._jsc.hadoopConfiguration()).rename(
        staged_path, target_path
    ):
        raise OSError(f"could not move {staged_dir} to {target_dir}")


def publish_partitions(
    spark: SparkSession, staged_dir: str, table_dir: str, keep_others: bool
) -> list[str]:
    """Overwrite a table's partitions with those staged by this run, and return the published paths.

    As in a static partition overwrite, all other partitions are deleted, unless `keep_others` is set.
    """
    empty_writer = (
        spark.createDataFrame([], "key int, value int")
        .write.mode("overwrite")
        .partitionBy("key")
    )
    if not keep_others:
        empty_writer.parquet(table_dir)
    published_dirs = []
    for staged_partition in list_paths(spark, f"{staged_dir}/*=*"):
        published_dirs.append(f"{table_dir}/{staged_partition.rpartition('/')[2]}")
        if keep_others:
            empty_writer.parquet(published_dirs[-1])
            for part_file in list_paths(spark, f"{staged_partition}/part-*"):
                move_folder(
                    spark,
                    part_file,
                    f"{published_dirs[-1]}/{part_file.rpartition('/')[2]}",
                )
        else:
            move_folder(spark, staged_partition, published_dirs[-1])
    return published_dirs


def _version_range(version_dir: str) -> range:
    first, last = VERSION_FOLDER_PATTERN.search(version_dir).groups()
    return range(int(first), int(last or first) + 1)


def list_committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """List a table's committed version directories, oldest first, excluding those superseded by compaction."""
    committed_dirs = [
        path.removesuffix("/_SUCCESS")
        for path in list_paths(spark, f"{table_dir}/version=*/_SUCCESS")
    ]
    active_dirs, covered_until = [], 0
    for version_dir in sorted(
        committed_dirs,
        key=lambda path: (_version_range(path).start, -_version_range(path).stop),
    ):
        if _version_range(version_dir).stop > covered_until:
            active_dirs.append(version_dir)
            covered_until = _version_range(version_dir).stop
    return active_dirs


def next_version(spark: SparkSession, table_dir: str) -> int:
    """Return a table's next version number. Numbers from interrupted writes are not reused."""
    return max(
        (
            _version_range(version_dir).stop
            for version_dir in list_paths(spark, f"{table_dir}/version=*")
        ),
        default=0,
    )


def engine_bucket() -> Column:
    """Return an expression for the hash bucket that stores an engine's readings."""
    return pmod(xxhash64(*SERVICE_ENGINE_KEY), lit(ENGINE_BUCKETS)).cast("int")


def write_by_engine(
    readings: DataFrame, version_dir: str, rebalance: bool = True
) -> None:
    """Write a version partitioned by bucket and sorted by unit number. Spark splits skewed buckets across files.

    `rebalance` can be disabled when each input partition already spans only a few buckets.
    """
    readings = readings.withColumn("bucket", engine_bucket())
    (
        (readings.hint("rebalance", "bucket") if rebalance else readings)
        .sortWithinPartitions("bucket", "unit_nr")
        .write.mode("overwrite")
        .partitionBy("bucket")
        .parquet(version_dir)
    )


def read_by_engine(
    spark: SparkSession, table_dir: str, schema: str, engines: DataFrame | None = None
) -> DataFrame:
    """Read a bucketed table's committed versions, optionally pruned to the buckets containing `engines`."""
    version_dirs = list_committed_versions(spark, table_dir)
    reader = spark.read.schema(f"{schema}, bucket int")
    df = (
        reader.option("basePath", table_dir).parquet(*version_dirs)
        if version_dirs
        else reader.parquet()
    )
    if engines is not None:
        buckets = [
            bucket for (bucket,) in engines.select(engine_bucket()).distinct().collect()
        ]
        df = df.filter(col("bucket").isin(buckets))
    return df.drop("version", "bucket")


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet write options that add an adaptively sized Bloom filter on `column` to each row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        # A row group is read if any key in the batch matches, so the false positive rate must be very low.
        f"parquet.bloom.filter.fpp#{column}": "1e-7",
        f"parquet.bloom.filter.candidates.number#{column}": "12",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(8 << 20),
        "parquet.block.row.count.limit": "1000000",
        # Parquet omits the Bloom filter for dictionary-encoded columns.
        f"parquet.enable.dictionary#{column}": "false",
    }


def filter_new_rows(
    rows: DataFrame, existing_df: DataFrame, key_column: str
) -> DataFrame:
    """Return the rows whose integer key is not already in a Parquet table.

    For small batches, the keys are pushed down to the scan. If the table was written with `bloom_filter_options`
    on the key, only row groups that may contain a match are read. The anti join then checks for exact matches.
    """
    keys = [
        int(value)
        for (value,) in rows.select(key_column).dropna().take(MAX_PROBED_KEYS + 1)
    ]
    if not keys:
        return rows
    key_predicate = (
        f"{key_column} IN ({', '.join(map(str, keys))})"
        if len(keys) <= MAX_PROBED_KEYS
        else f"{key_column} IS NOT NULL"
    )
    return rows.join(
        existing_df.filter(key_predicate).select(key_column), key_column, "left_anti"
    )


def compact_versions(
    spark: SparkSession,
    table_dir: str,
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
    bucketed_schema: str | None = None,
    write_options: Mapping[str, str] | None = None,
) -> None:
    """Compact a table's latest versions into one directory once it has more than `MAX_VERSIONS`.

    An older directory is included only when the newer ones together span about as many versions, so each
    row is rewritten a logarithmic number of times. Superseded directories are retained for active readers.
    Pass `bucketed_schema` for tables written with `write_by_engine`.
    """
    version_dirs = list_committed_versions(spark, table_dir)
    if len(version_dirs) <= MAX_VERSIONS:
        return
    ranges = [_version_range(version_dir) for version_dir in version_dirs]
    start_index = len(version_dirs) - 2
    while start_index > 0 and len(ranges[start_index - 1]) <= 2 * (
        ranges[-1].stop - ranges[start_index].start
    ):
        start_index -= 1

    df = spark.read.load(
        version_dirs[start_index:], "parquet", bucketed_schema, recursiveFileLookup=True
    )
    if deduplicate:
        df = deduplicate(df).select(*df.columns)
    compacted_dir = (
        f"{table_dir}/version={ranges[start_index].start}-{ranges[-1].stop - 1}"
    )
    if bucketed_schema:
        write_by_engine(df, compacted_dir)
    else:
        df.write.mode("overwrite").options(**write_options or {}).parquet(compacted_dir)


def find_csv_sets(
    spark: SparkSession,
    base_dir: str,
    partition_columns: Sequence[str],
    file_pattern: str,
) -> dict[tuple[str, ...], str]:
    """Return the path of each CSV file set in a directory, keyed by its partition values.

    A set is either a Hive-style partition directory (nested `column=value`) or a single file whose name
    matches `file_pattern`, a regular expression with a named group per partition column.
    """
    csv_sets = {}
    for path in list_paths(spark, f"{base_dir}/*.csv"):
        if match := re.fullmatch(file_pattern, path.rpartition("/")[2]):
            csv_sets[tuple(match[column] for column in partition_columns)] = path
    for path in list_paths(
        spark, "/".join([base_dir, *(f"{column}=*" for column in partition_columns)])
    ):
        partition_values = [
            unquote(part.partition("=")[2])
            for part in path.split("/")[-len(partition_columns) :]
        ]
        csv_sets[
            tuple(
                "" if value == EMPTY_PARTITION else value for value in partition_values
            )
        ] = path
    return dict(sorted(csv_sets.items()))


def validate_csv_headers(
    spark: SparkSession, paths: Sequence[str], required_columns: Sequence[str]
) -> dict[str, list[str]]:
    """Validate every file's header and return the column names of each non-empty CSV file set.

    Headers are extracted on the executors, and only one row per set is collected, regardless of the
    file count. Column order may differ between sets, but all files in a set must have the same header.
    """
    if not paths:
        return {}
    first_splits = [
        spark.read.text(path)
        .filter(col("_metadata.file_block_start") == 0)
        .select(lit(path).alias("csv_set"), "_metadata.file_path", "value")
        for path in paths
    ]
    min_max_headers = (
        functools.reduce(DataFrame.unionByName, first_splits)
        .withColumn("serial", monotonically_increasing_id())
        .groupBy("csv_set", "file_path")
        .agg(min_by("value", "serial").alias("header"))
        .groupBy("csv_set")
        .agg(F.min(struct("header", "file_path")), F.max(struct("header", "file_path")))
    )
    headers = {}
    for path, min_entry, max_entry in sorted(min_max_headers.collect()):
        for header, file_path in (min_entry, max_entry):
            headers[path] = next(csv.reader([header]), [])
            require_columns(headers[path], required_columns, unquote(file_path))
        if min_entry.header != max_entry.header:
            raise ValueError(
                f"{unquote(min_entry.file_path)} and {unquote(max_entry.file_path)} have different headers"
            )
    return headers
