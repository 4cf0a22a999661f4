"""Stateful processors for the telemetry streams, backed by Spark's keyed state store.

Each micro-batch reads and writes state only for its own keys, and Spark commits that state together with
the batch's offsets. State per key is bounded regardless of history length, and every shuffle is preceded by
map-side aggregation, so a hot key (such as an engine sending a third of all rows) does not overload a task.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import inline, shiftright
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from wearline.operators.summaries import (
    READING_TYPE,
    Summary,
    combine_summaries,
    newest_per_cycle,
    pack_readings,
    power_sums,
)
from wearline.schema import CYCLE_COLUMN, SERVICE_ENGINE_KEY
from wearline.sources.storage import list_paths

PROVIDER_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# History is stored in blocks of 2^7 cycles, so a new or corrected reading rewrites only one block.
STATE_BLOCK_BITS = 7

LATEST_READING_SCHEMA = (
    f"{CYCLE_COLUMN} bigint, recency int, reading_id bigint, channels array<double>"
)
SUMMARY_SCHEMA = "dataset string, unit_nr bigint, summary binary"


def _unpack_latest_readings(rows: Iterator[Row], keep: int) -> np.ndarray:
    """Deserialize a key's packed readings, deduplicate them by cycle and return the latest `keep` cycles."""
    readings = np.empty(0, READING_TYPE)
    for row in rows:
        readings = newest_per_cycle(readings, np.frombuffer(row.packed, READING_TYPE))[
            -keep:
        ]
    return readings


def _diff_readings(readings: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the readings with no match on cycle and reading ID in `reference`, which must be sorted by cycle."""
    if not len(reference):
        return readings
    candidates = reference.take(
        reference["cycle"].searchsorted(readings["cycle"]), mode="clip"
    )
    return readings[
        (candidates["cycle"] != readings["cycle"])
        | (candidates["reading_id"] != readings["reading_id"])
    ]


class LatestReadingsProcessor(StatefulProcessor):
    """Stores an engine's latest cycles as queryable structs and emits the engine key when they change."""

    def __init__(self, count: int):
        self.count = count

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState(
            "latest", f"readings array<struct<{LATEST_READING_SCHEMA}>>"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: object
    ) -> Iterator[Row]:
        (stored_readings,) = self.latest.get() or ([],)
        previous = np.array(
            [
                (cycle, reading_id, channels)
                for cycle, _, reading_id, channels in stored_readings
            ],
            READING_TYPE,
        )
        updated = newest_per_cycle(previous, _unpack_latest_readings(rows, self.count))[
            -self.count :
        ]
        if len(_diff_readings(updated, previous)):
            cycles, reading_ids, channels = (
                updated[name].tolist() for name in READING_TYPE.names
            )
            self.latest.update(
                (list(zip(cycles, range(len(updated), 0, -1), reading_ids, channels)),)
            )
            yield Row(dataset=key[0], unit_nr=key[1])


class BlockChangesProcessor(StatefulProcessor):
    """Stores the readings for one block of an engine's cycles and emits a summary delta when a batch changes them.

    This is the only stage that can detect duplicate readings and look up the values a correction retracts.
    """

    def __init__(self, keep: int):
        self.keep = keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.block = handle.getValueState("block", "packed binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: object
    ) -> Iterator[Row]:
        (stored_bytes,) = self.block.get() or (b"",)
        previous = np.frombuffer(stored_bytes, READING_TYPE)
        updated = newest_per_cycle(
            previous, _unpack_latest_readings(rows, 1 << STATE_BLOCK_BITS)
        )
        added = _diff_readings(updated, previous)
        retracted = _diff_readings(previous, updated)
        if len(added):
            self.block.update((updated.tobytes(),))
            delta = Summary(
                power_sums(added["channels"]) - power_sums(retracted["channels"]),
                added[-self.keep :],
            )
            yield Row(dataset=key[0], unit_nr=key[1], summary=delta.to_bytes())


class EngineSummaryProcessor(StatefulProcessor):
    """Merges block-level deltas into an engine's full-history summary and emits the result."""

    def __init__(self, keep: int):
        self.keep = keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.summary = handle.getValueState("summary", "summary binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: object
    ) -> Iterator[Row]:
        updated = previous = Summary.from_bytes(*self.summary.get() or (None,))
        for row in rows:
            updated = updated.merged(Summary.from_bytes(row.summary), self.keep)
        if previous.count > len(previous.tail):
            # Once the tail has been truncated, extending it to earlier cycles would leave gaps.
            updated = Summary(
                updated.moments,
                updated.tail[updated.tail["cycle"] >= previous.tail["cycle"][0]],
            )
        summary_bytes = updated.to_bytes()
        self.summary.update((summary_bytes,))
        yield Row(dataset=key[0], unit_nr=key[1], summary=summary_bytes)


def track_latest_readings(telemetry: DataFrame, count: int) -> DataFrame:
    """Track each engine's latest `count` cycles in state and return a stream of the engines whose state changed."""
    if count < 1:
        raise ValueError("at least one reading per engine must be kept")
    telemetry.sparkSession.conf.set(PROVIDER_CONF_KEY, ROCKSDB_PROVIDER)
    return (
        pack_readings(telemetry, SERVICE_ENGINE_KEY, count)
        .groupBy(*SERVICE_ENGINE_KEY)
        .transformWithState(
            LatestReadingsProcessor(count),
            "dataset string, unit_nr bigint",
            "Append",
            "None",
        )
    )


def read_latest_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the `track_latest_readings` state as of the last committed batch. Safe while the stream is running."""
    if not list_paths(spark, f"{checkpoint_dir}/commits/[0-9]*"):
        return spark.createDataFrame(
            [], f"dataset string, unit_nr bigint, {LATEST_READING_SCHEMA}"
        )
    state = (
        spark.read.format("statestore")
        .option("stateVarName", "latest")
        .load(checkpoint_dir)
    )
    return state.select("key.*", inline("value.readings"))


def track_engine_summaries(telemetry: DataFrame, keep: int) -> DataFrame:
    """Emit the updated `summary` of each engine changed by a micro-batch, with a tail of up to `keep` readings."""
    telemetry.sparkSession.conf.set(PROVIDER_CONF_KEY, ROCKSDB_PROVIDER)
    block_key = [*SERVICE_ENGINE_KEY, "block"]
    telemetry_with_block = telemetry.withColumn(
        "block", shiftright(CYCLE_COLUMN, STATE_BLOCK_BITS)
    )
    block_deltas = (
        pack_readings(telemetry_with_block, block_key, 1 << STATE_BLOCK_BITS)
        .groupBy(*block_key)
        .transformWithState(
            BlockChangesProcessor(keep), SUMMARY_SCHEMA, "Append", "None"
        )
    )
    return (
        combine_summaries(block_deltas, keep)
        .groupBy(*SERVICE_ENGINE_KEY)
        .transformWithState(
            EngineSummaryProcessor(keep), SUMMARY_SCHEMA, "Append", "None"
        )
    )
