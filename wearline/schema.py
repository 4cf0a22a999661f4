"""Column names and schemas of the fleet tables, and constants shared by all jobs."""

from collections.abc import Iterable
from datetime import datetime

# Sub-fleets, each served by its own model.
DATASETS = ["FD001", "FD002", "FD003", "FD004"]

# A reading has 24 channels: three operating settings, then 21 sensors.
SETTING_COLUMNS = [f"op_setting_{number}" for number in range(1, 4)]
SENSOR_COLUMNS = [f"sensor_{number}" for number in range(1, 22)]
CHANNEL_COLUMNS = SETTING_COLUMNS + SENSOR_COLUMNS

# Unit numbers are not unique across datasets and splits, so an engine needs a composite key.
ENGINE_KEY = ["dataset", "split", "unit_nr"]
# In-service engines are always in the "test" split, so their key omits it.
SERVICE_ENGINE_KEY = ["dataset", "unit_nr"]
CYCLE_COLUMN = "time_in_cycles"
READING_KEY = [*ENGINE_KEY, CYCLE_COLUMN]

# Remaining useful life (RUL) labels are capped at this many cycles, because wear is not measurable any earlier.
RUL_CAP = 125
# RUL thresholds, in cycles, below which an engine is critical or, by default, flagged for an alert.
CRITICAL_RUL = 15
ALERT_THRESHOLD = 30

# Readings per model input window, unless the model overrides it.
CONTEXT_LENGTH = 56
# Patch-based models split a window into overlapping patches of 16 readings with a stride of 8.
PATCH_LENGTH = 16
PATCH_STRIDE = 8

# Default random seed for all jobs.
SEED = 42
# Scheduled jobs take their run time as a parameter so that retries are deterministic. This is
# the default, in UTC; the CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2025, 3, 31, 2, 0, 0)

# Explicit schemas for tables that are also ingested from streams or JSON.
TELEMETRY_SCHEMA = (
    "reading_id bigint, received_at timestamp_ntz, dataset string, split string, unit_nr bigint, "
    "time_in_cycles bigint, " + ", ".join(f"{name} double" for name in CHANNEL_COLUMNS)
)
RAW_LINES_SCHEMA = "drop_id bigint, file_name string, line_no bigint, line_text string"
MANUALS_SCHEMA = "entry_no bigint, id string, title string, content string, sensor_signatures array<string>, embedding array<float>"
TOOL_CALLS_SCHEMA = (
    "call_id bigint, called_at timestamp_ntz, tool string, engine_id bigint, dataset string, rul_threshold double, "
    "num_cycles int, query_text string, query_vector array<float>, top_k int, priority string, description string, "
    "failure_mode_id string, part_id string, work_order_id bigint"
)
SPARE_LOADS_SCHEMA = "load_id bigint, loaded_at timestamp_ntz, part_id string, part_name string, quantity int, min_stock int"
MONITOR_POINTS_SCHEMA = (
    "point_id bigint, ts timestamp_ntz, resource_type string, job_name string, metric_type string, status string, "
    "point_value bigint"
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class NoDataError(ValueError):
    """Raised when an input contains no usable data."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source_name: str
) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing them in sorted order."""
    missing_columns = sorted(set(required_columns) - set(actual_columns))
    if missing_columns:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing_columns)}"
        )
