"""Test helpers for building small input tables and comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wearline import schema
from wearline.schema import CHANNEL_COLUMNS, SENSOR_COLUMNS
from wearline.sources.storage import list_committed_versions

SCHEMAS = {
    "telemetry": schema.TELEMETRY_SCHEMA,
    "rul_sidecar": "unit_nr bigint, dataset string, rul int",
    "raw_lines": schema.RAW_LINES_SCHEMA,
    "checkpoints": (
        "file_path string, dataset string, run_tag string, val_mae double, val_rmse double, context_length int, "
        "n_regimes int, op_mean array<double>, op_std array<double>, regime_centers array<array<double>>, "
        "sensor_means array<array<double>>, sensor_stds array<array<double>>, weights array<array<double>>, bias double"
    ),
    "predictions": (
        "row_no bigint, dataset string, unit_number bigint, cycle bigint, operating_regime int, "
        "predicted_rul double, actual_rul double"
    ),
    "run_log": (
        "entry_id bigint, logged_at timestamp_ntz, run_id bigint, dataset string, entry_name string, step int, "
        "entry_value double"
    ),
    "manuals": schema.MANUALS_SCHEMA,
    "tool_calls": schema.TOOL_CALLS_SCHEMA,
    "work_orders": (
        "id bigint, engine_id bigint, priority string, description string, status string, created_at string, "
        "failure_mode_id string"
    ),
    "spare_stock": "part_id string, part_name string, quantity int, min_stock int",
    "spare_loads": schema.SPARE_LOADS_SCHEMA,
    "monitor_points": schema.MONITOR_POINTS_SCHEMA,
}
TABLES = {
    name: dict(column.split() for column in columns.split(", "))
    for name, columns in SCHEMAS.items()
}

START = datetime(2025, 3, 3)
OPERATING_CONDITIONS = np.array(
    [[0.0, 0.1, 100.0], [20.0, 0.7, 60.0], [42.0, 0.8, 80.0]]
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_reading_ids = itertools.count(1)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the shared SparkSession's configuration, restoring it on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _arrow_type(dtype: str) -> pa.DataType:
    return (
        pa.list_(_arrow_type(dtype[len("array<") : -1]))
        if dtype.startswith("array<")
        else _ARROW_TYPES[dtype]
    )


def to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named input table's schema. Missing columns are null."""
    arrow_schema = pa.schema(
        [(name, _arrow_type(dtype)) for name, dtype in TABLES[table_name].items()]
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table_name, rows), path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_all_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the rows from all committed versions of a table."""
    return (
        spark.read.option("basePath", table_dir)
        .parquet(*list_committed_versions(spark, table_dir))
        .drop("version")
    )


def make_reading(
    dataset: str,
    split: str,
    unit: int | None,
    cycle: int | None,
    value: float = 1.0,
    **overrides,
) -> dict:
    """Build a telemetry row with an auto-incrementing ID and every channel defaulting to `value`."""
    key = {"dataset": dataset, "split": split, "unit_nr": unit, "time_in_cycles": cycle}
    return {
        "reading_id": next(_reading_ids),
        "received_at": START,
        **key,
        **dict.fromkeys(CHANNEL_COLUMNS, value),
        **overrides,
    }


def history(
    dataset: str, split: str, unit: int, cycles: Iterable[int], cycles_left: int = 0
) -> list[dict]:
    """Generate telemetry for one engine in three operating conditions, with sensor values rising toward failure."""
    cycles = list(cycles)
    rng = np.random.default_rng([unit, len(cycles), len(split)])
    rows = []
    for index, cycle in enumerate(cycles):
        condition = rng.integers(len(OPERATING_CONDITIONS))
        wear = math.exp(-(len(cycles) - 1 - index + cycles_left) / 60)
        sensors = (
            100 * condition
            + wear * (np.arange(len(SENSOR_COLUMNS)) % 4)
            + rng.normal(0, 0.1, len(SENSOR_COLUMNS))
        )
        sensors[0] = 518.5
        values = [
            *(OPERATING_CONDITIONS[condition] + rng.normal(0, 0.01, 3)).round(3),
            *sensors.round(4),
        ]
        channels = dict(zip(CHANNEL_COLUMNS, map(float, values)))
        rows.append(
            make_reading(
                dataset,
                split,
                unit,
                cycle,
                received_at=START + timedelta(hours=2 * index),
                **channels,
            )
        )
    return rows


def checkpoint(
    dataset: str,
    run_tag: str = "20250101_020000",
    context_length: int = 36,
    **overrides,
) -> dict:
    """Build a valid model checkpoint row compatible with the telemetry from `history`."""
    rng = np.random.default_rng([context_length, int(run_tag[:8])])
    op_mean = OPERATING_CONDITIONS.mean(axis=0)
    op_std = OPERATING_CONDITIONS.std(axis=0)
    return {
        "file_path": f"models/{dataset}/{run_tag}",
        "dataset": dataset,
        "run_tag": run_tag,
        "context_length": context_length,
        "n_regimes": len(OPERATING_CONDITIONS),
        "op_mean": op_mean.tolist(),
        "op_std": op_std.tolist(),
        "regime_centers": ((OPERATING_CONDITIONS - op_mean) / op_std).tolist(),
        "sensor_means": [
            [518.5] + [100.0 * regime] * 20
            for regime in range(len(OPERATING_CONDITIONS))
        ],
        "sensor_stds": [[0.0] + [0.7] * 20] * len(OPERATING_CONDITIONS),
        "weights": (
            rng.normal(-3, 2, (context_length, len(CHANNEL_COLUMNS))) / context_length
        ).tolist(),
        "bias": 100.0,
        **overrides,
    }


def make_linear_checkpoint(
    run_tag: str = "20250101_020000", context_length: int = 1, bias: float = 0.0
) -> dict:
    """Build an FD001 checkpoint that predicts `bias` plus the unnormalized sum of sensor_1 over the context window."""
    no_scaling = {
        "op_mean": [0.0] * 3,
        "op_std": [1.0] * 3,
        "sensor_means": [[0.0] * 21],
        "sensor_stds": [[1.0] * 21],
    }
    weights = [[float(name == "sensor_1") for name in CHANNEL_COLUMNS]] * context_length
    single_regime = {"n_regimes": 1, "regime_centers": [[0.0] * 3]}
    return checkpoint(
        "FD001",
        run_tag,
        context_length,
        **no_scaling,
        **single_regime,
        weights=weights,
        bias=bias,
    )


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(query)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert result_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows, "the tables should give the job something to do"
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Assert that rows match in any order, comparing floats (including nested ones) within a tolerance."""
    actual, expected = (
        sorted(map(_to_nested_tuples, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert left == right or _is_close(
            left, right, tolerance
        ), f"{left!r:.600} != {right!r:.600}"


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
