"""Small edge-case versions of all input tables. All rows and texts are synthetic test data."""

import math
from datetime import UTC, datetime, timedelta

import numpy as np

from tests.support import START, TABLES, checkpoint, history, make_reading
from wearline.schema import CHANNEL_COLUMNS

NAN, INF = math.nan, math.inf
# This local time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
# Covers consecutive cycles across block boundaries, single-reading blocks, and negative cycles.
RIG_CYCLES = [
    *range(-20, 30),
    *range(4060, 4130),
    *range(9000, 300_000, 9000),
    *range(303_080, 303_170),
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "telemetry": _telemetry(),
        "rul_sidecar": _rows(
            "rul_sidecar",
            *(
                (unit, "FD001", rul)
                for unit, rul in {55: 3, 56: None, 57: 140, 81: 20, 404: 9}.items()
            ),
            (9001, "FD002", 0),
            (1, "FD004", -4),
        ),
        "raw_lines": _raw_lines(),
        "checkpoints": _checkpoints(),
        "predictions": _predictions(),
        "run_log": _run_log(),
        "manuals": _manuals(),
        "tool_calls": _tool_calls(),
        "work_orders": _rows(
            "work_orders",
            (3, 1, "HIGH", "two\nlines", "OPEN", "2025-03-03T00:00:00", "xhpc-1"),
            (4, 1, "low", "", "OPEN", "2025-03-03T00:00:01", None),
            (9, 3, "LOW", "other spelling", "open", "2025-03-03T00:00:02", "HPC-001"),
            (70, 777, "LOW", "unknown engine", None, "2025-03-03T00:00:03", "FAN-1"),
        ),
        "spare_stock": _rows(
            "spare_stock",
            ("HPC-BLADE-001", "blade", 9, None),
            ("A", "exact", 5, 5),
            ("B", "owed", -1, 0),
            ("C", "untouched", 10, None),
        ),
        "spare_loads": _rows(
            "spare_loads",
            (5, START, "A", "newer", 7, None),
            (5, START, "A", "newer", 7, None),
            (4, DST_GAP_TIMESTAMP, "A", "older but later", 1, 1),
            (6, START, "A", None, 99, 1),
            (7, START, "a", "lower case", -2, 3),
            (-8, START, "B", "negative id", 2, 2),
            (9, START, None, "no id", 1, 1),
        ),
        "monitor_points": _monitor_points(),
    }


def _rows(table: str, *values: tuple) -> list[dict]:
    return [dict(zip(TABLES[table], row)) for row in values]


def _telemetry() -> list[dict]:
    rows = []
    for length in (1, 3, 7, 9, 10, 23, 55, 56, 57, 81):
        rows += history(
            "FD001", "test", length, range(1, length + 1), cycles_left=length % 4 * 15
        )
    for unit, length in enumerate((56, 70, 140, 12), start=1):
        rows += history("FD001", "train", unit, range(1, 2 * length, 2))
    rows += history("FD002", "test", 9001, RIG_CYCLES) + history(
        "FD002", "train", 1, range(4050, 4150)
    )
    rows += history("FD003", "test", 1, range(1, 40)) + history(
        "FD004", "test", 1, range(1, 30)
    )
    rows += history("fd001", "test", 1, range(1, 5)) + history(
        "FD001", "spare", 1, range(1, 60)
    )
    rows += [rows[5]] * 200
    return rows + [
        make_reading("FD001", "test", 57, 57, 2.5),
        make_reading("FD001", "test", 57, 56, sensor_4=NAN),
        make_reading("FD001", "test", 57, 58, sensor_21=-INF),
        make_reading("FD001", "test", 500, 1, op_setting_1=None),
        make_reading("FD001", "test", 500, 2, op_setting_1=NAN, sensor_2=INF),
        make_reading("FD001", "test", None, 1, 0.0),
        make_reading("FD001", "test", 7, None, -0.0),
        make_reading("FD001", "", 1, 1),
        make_reading("odd name/50%: x=1", "train", 1, 1, 1e-300),
    ]


def _raw_lines() -> list[dict]:
    def to_lines(rows: list[dict]) -> list[str]:
        return [
            " ".join(
                str(row[name])
                for name in ("unit_nr", "time_in_cycles", *CHANNEL_COLUMNS)
            )
            for row in rows
        ]

    ones = " 1" * 23
    numeric_edge_cases = [
        "1.",
        ".5",
        "-1e-3",
        "+2E+2",
        "1e999",
        "NaN",
        "inf",
        "12,5",
        "7d",
        "0x1F",
        "４２",
        ".",
        "1e",
        "1.2.3",
    ]
    files = {
        (1, "test_FD001.txt"): [
            "unit cycle readings",
            *to_lines(
                history("FD001", "test", 1, range(1, 60))
                + history("FD001", "test", 2, range(1, 58))
            ),
            *to_lines(
                history("FD001", "test", 3, range(60, 0, -1))
                + history("FD001", "test", 1, [59])
            ),
        ],
        (1, "train_FD001.txt"): [
            *(
                f"\t{unit}  1{ones} {value} \r"
                for unit, value in enumerate(numeric_edge_cases, start=1)
            ),
            *(
                None,
                "",
                " \t",
                f"1.0 1{ones} 1",
                f"-1 1{ones} 1",
                f"{'9' * 19} 1{ones} 1",
                f"007 2{ones} 1",
            ),
            *(
                f"1 1{ones}",
                f"1 1{ones} 1 1",
                f"1 2{ones} 1 ",
                f"1 3{ones} 1 ",
                "1 " * 5000,
            ),
        ],
        (1, "RUL_FD001.txt"): ["12 ", "", None, "x", "\t130\r", "-3", "1234567890"],
        (2, "test_FD001.txt"): to_lines(history("FD001", "test", 1, range(1, 4))),
        (2, "RUL_FD002.txt"): ["5"],
        (2, "train_FD009.txt"): [f"1 1{ones} 1"],
        (2, "test_FD002.txt.bak"): [f"1 1{ones} 1"],
    }
    return _rows(
        "raw_lines",
        *(
            (*file, line_no, line)
            for file, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ),
    )


def _checkpoints() -> list[dict]:
    centers = checkpoint("FD002")["regime_centers"]
    single_regime = {
        "n_regimes": 1,
        "regime_centers": [[0.0] * 3],
        "sensor_means": [[90.0] * 21],
        "sensor_stds": [[80.0] * 21],
    }
    return [
        checkpoint("FD001", "20250101_020000", 36, val_mae=1.0),
        checkpoint("FD001", "20250102_020000", 56, val_mae=9.0),
        checkpoint("FD001", "20250103_020000", 56, bias=NAN, op_std=[1.0, None, 1.0]),
        checkpoint("FD002", "20250101_020000", 56, file_path="models/FD002/a"),
        checkpoint(
            "FD002",
            "20250101_020000",
            36,
            file_path="models/FD002/b",
            regime_centers=[centers[0], centers[1], centers[1]],
        ),
        checkpoint("FD003", "20250101_020000", n_regimes=None),
        checkpoint(
            "FD003",
            "20250102_020000",
            sensor_means=[[1.0] * 21, None, [1.0] * 21],
            op_mean=[1.0, INF, 1.0],
        ),
        {**checkpoint("FD003", "20250103_020000"), "context_length": 0, "weights": []},
        checkpoint(
            "FD004", "20250101_020000", 12, op_std=[0.0, -1.0, 2.0], **single_regime
        ),
    ]


def _predictions() -> list[dict]:
    regular_rows = [
        ("FD001", 1, cycle, 0, 70.5 - cycle * 1.1, 70.0 - cycle) for cycle in range(70)
    ]
    edge_cases = [
        ("FD001", 1, 69, None, 31.0, 1.0),
        ("FD001", 1, 70, 0, NAN, 0.0),
        ("FD001", 2, 1, 0, 30.0, 29.0),
        ("FD001", 3, 1, 0, 29.9, 30.0),
        ("FD001", 4, 1, 0, 90.0, 125.0),
        ("FD001", 5, 1, 0, 40.0, 20.0),
        ("FD001", 5, 2, 0, -0.5, 19.0),
        ("FD001", None, 1, 0, 1.0, 1.0),
        ("FD002", 1, 1, 0, 1e30, 5.0),
        ("FD002", 1, 2, 0, -1e4, 5.0),
        ("FD003", 1, 1, 0, INF, 5.0),
        ("FD003", 1, None, 0, 1.0, None),
    ]
    return _rows(
        "predictions",
        *((row_id, *row) for row_id, row in enumerate(regular_rows + edge_cases)),
    )


def _run_log() -> list[dict]:
    val_maes = {
        1: [5, 4, 4, 6, 6, 7, 8, 3],
        2: [NAN, None, INF, NAN, NAN, 2],
        3: [9, 3, 3.5, 3.6, 3.7, 3.8, 3.9],
        4: [3] + [4] * 30,
    }
    entries = [
        (run, "val_mae", step, value)
        for run, values in val_maes.items()
        for step, value in enumerate(values)
    ]
    entries += [
        (5, "val_mae", step, 9 - step / 1e5 if step < 200_000 else 9)
        for step in range(0, 900_000, 40_000)
    ]
    entries += [
        (3, "val_mae", 0, None),
        (3, "train_loss", 9, 1.0),
        (3, "val_mae", None, 0.1),
        (6, "learning_rate", 0, 0.1),
    ]
    for run, test_mae in enumerate([10, 11, 11.55, 20, NAN, 9, 12, 30, 13.2], start=1):
        entries += [
            (run, "context_length", None, 36 + run % 2 * 20),
            (run, "lr", None, 2e-4),
            (run, "test_mae", 0, test_mae),
        ]
    entries += [(9, "lr", 3, NAN), (1, "test_rmse", 0, 12)]
    return _rows(
        "run_log",
        *(
            (entry_id, START + timedelta(days=run // 2), run, "FD001", *entry)
            for entry_id, (run, *entry) in enumerate(entries)
        ),
        (len(entries), START, 1, "FD002", "test_mae", 0, 1.0),
    )


def _random_vector(seed: int, scale: float = 1.0) -> list[float]:
    return (scale * np.random.default_rng(seed).normal(size=64)).tolist()


def _manuals() -> list[dict]:
    return _rows(
        "manuals",
        (
            1,
            "HPC-1",
            "Old title",
            "Superseded text about the compressor.",
            ["sensor_7"],
            _random_vector(1),
        ),
        (
            2,
            "HPC-1",
            "Compressor pressure",
            " \r\n Watch sensor_7 and SENSOR_8.\r\n ",
            [],
            _random_vector(2),
        ),
        (
            3,
            "COPY",
            "Compressor pressure",
            "Watch sensor_7 and SENSOR_8.",
            None,
            _random_vector(2, scale=4),
        ),
        (
            4,
            "_a/b c+d%.md",
            "# Turbine",
            "core temperature\n\n**ID:** decoy\n\nsensor_4 %s",
            [None],
            _random_vector(3),
        ),
        (5, "..", None, None, None, [0.0] * 64),
        (
            6,
            "Ünï",
            "ΟΔΟΣ Straße",
            "Prüfstand ٤٢ x² turbine degradation " * 3,
            None,
            _random_vector(4)[:63],
        ),
        (
            7,
            "NAN",
            "Fuel",
            "fuel flow " * 8000 + "needle",
            None,
            [NAN, *_random_vector(5)[1:]],
        ),
        (8, "NULL", "", " ", None, [None, *_random_vector(6)[1:]]),
    )


def _tool_calls() -> list[dict]:
    engines = [
        ("fd001", 55),
        (None, 56),
        ("FD001", 1),
        ("FD002", 9001),
        ("FD001", 500),
        ("FD001", None),
        ("FD003", 1),
        (" FD001", 1),
    ]
    calls = [
        {
            "tool": "triage",
            "dataset": dataset,
            "engine_id": unit,
            "rul_threshold": threshold,
        }
        for dataset, unit in engines
        for threshold in (None, NAN, 0.0, 90.0)
    ]
    calls += [
        {
            "tool": "get_latest_readings",
            "dataset": dataset,
            "engine_id": unit,
            "num_cycles": cycles,
        }
        for dataset, unit in engines
        for cycles in (None, 0, 1, 2**31 - 1)
    ]
    queries = [
        ("pressure SENSOR_7?", _random_vector(2)),
        ("οδος needle", [0.0] * 64),
        ("unheard", _random_vector(9)[:5]),
        (None, None),
        ("", _random_vector(7)),
    ]
    calls += [
        {
            "tool": "search_manuals",
            "query_text": text,
            "query_vector": vector,
            "top_k": top_k,
        }
        for text, vector in queries
        for top_k in (None, 0, 1, 50)
    ]
    order = {
        "tool": "create_work_order",
        "engine_id": 1,
        "priority": "urgent",
        "description": "",
    }
    calls += [
        order,
        {**order, "called_at": DST_GAP_TIMESTAMP.replace(microsecond=80_000)},
        {**order, "priority": None},
        order,
    ]
    calls += [
        {"tool": "check_parts_inventory", "part_id": part_id}
        for part_id in ("A", "a", "B", "C", "HPC-BLADE-001", None)
    ]
    calls += [
        {"tool": "get_work_order", "work_order_id": order_id}
        for order_id in (3, 3, 5, 70, None)
    ] + [{"tool": "ping"}]
    rows = [
        {"call_id": index**4, "called_at": DST_GAP_TIMESTAMP, **call}
        for index, call in enumerate(calls)
    ]
    return rows + rows[::3]


def _monitor_points() -> list[dict]:
    def make_attempt(day: int, status: str | None, count: int | None) -> tuple:
        return (
            DST_GAP_TIMESTAMP + timedelta(days=day),
            "run_job",
            "nightly",
            "completed_task_attempt_count",
            status,
            count,
        )

    def make_trigger(job: str, day: int, last_run_day: int) -> tuple:
        last_run_at = (DST_GAP_TIMESTAMP + timedelta(days=last_run_day)).replace(
            tzinfo=UTC
        )
        measured_at = DST_GAP_TIMESTAMP + timedelta(days=day, seconds=59.9)
        return (
            measured_at,
            "cloud_scheduler_job",
            job,
            "last_job_run_time",
            None,
            int(last_run_at.timestamp() * 1000),
        )

    points = [make_attempt(day, "failed", 1) for day in (0, 1, 2, 3, 4, 6)]
    points += [
        make_attempt(2, "succeeded", 2),
        make_attempt(2, None, 1),
        make_attempt(2, "unknown", 1),
        make_attempt(5, "failed", 0),
        make_attempt(7, "failed", None),
    ]
    points += [
        (
            DST_GAP_TIMESTAMP - timedelta(microseconds=1),
            *make_attempt(0, "cancelled", 1)[1:],
        )
    ]
    points += [make_trigger("gaps", day, day) for day in (0, 1, 4, 6)] + [
        make_trigger("gaps", 6, 1),
        make_trigger("gaps", 6, 400),
    ]
    points += [make_trigger("steady", day, day) for day in (7, 8)] + [
        make_trigger("never", 0, -30_000)
    ]
    points += [
        (START + timedelta(days=90), "build_job", "other", "last_job_run_time", None, 1)
    ]
    rows = _rows(
        "monitor_points", *((point_id, *point) for point_id, point in enumerate(points))
    )
    return rows + rows[::2]
