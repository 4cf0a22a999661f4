"""Build engine histories from telemetry: cleaning, labelling, holdout splits and sliding windows.

A single endurance rig can account for a large share of all readings, so no operation here requires a
whole history in one task. Histories are split into *blocks* of 4,096 cycle numbers. An engine has one
reading per cycle, so this also bounds a block's row count. Most engines fit in a single block.
Engine attributes are replicated once per block and joined at block level.

A *segment* is a block plus its lookback rows (`lead_in`): copies of the preceding readings, taken from
as many earlier blocks as needed. Trailing windows computed per segment then match those computed
over the whole history, regardless of gaps in the cycle numbers.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    first,
    flatten,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    max_by,
    pmod,
    raise_error,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wearline.functions.numeric import from_tensor, group_indices_by_value, to_tensor
from wearline.operators.skew import add_row_numbers, salted_join
from wearline.schema import (
    CHANNEL_COLUMNS,
    CYCLE_COLUMN,
    ENGINE_KEY,
    READING_KEY,
    RUL_CAP,
    SEED,
    require_columns,
)
from wearline.sources.storage import ensure_checkpoint_dir

BLOCK_BITS = 12
# Distinct cycles are counted using bitmaps of 64-bit words.
WORD_BITS = 6
# Maximum number of engine or route rows to broadcast. Each row has only a few small fields.
MAX_BROADCAST_ROWS = 500_000
# Maximum number of raw rows per block that may be sent to one task without deduplicating first.
MAX_BLOCK_ROWS = 8 << BLOCK_BITS
# Number of windows built at a time, small enough to stay in the CPU cache.
WINDOWS_PER_CALL = 256

VALIDATION_PERCENT = 20
# The leading bits of the engine hash divide each fleet into 4,096 evenly filled buckets.
SAMPLING_BUCKET_BITS = 12


def is_complete() -> Column:
    """Return a predicate for rows with a non-null unit and cycle and 24 finite channels. It never evaluates to null."""
    # x * 0 equals 0 only for finite x, so a single sum checks all channels without branching on each.
    zero = lit(0.0)
    all_finite = sum(col(name) * zero for name in CHANNEL_COLUMNS).eqNullSafe(zero)
    return col("unit_nr").isNotNull() & col(CYCLE_COLUMN).isNotNull() & all_finite


def clean_telemetry(
    telemetry: DataFrame, attribute_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the complete row with the highest id per engine and cycle, with its values packed into `channels`.

    An incomplete correction never supersedes an earlier row. Using an aggregation instead of a window
    function lets each task deduplicate map-side before the shuffle. `attribute_cols` are passed
    through and must be constant within each engine.
    """
    require_columns(
        telemetry.columns,
        ["reading_id", "received_at", *READING_KEY, *CHANNEL_COLUMNS],
        "telemetry",
    )
    return (
        telemetry.filter(is_complete())
        .withColumn("channels", array(*CHANNEL_COLUMNS))
        # Put the most granular key first so that most sort comparisons short-circuit.
        .groupBy(*reversed(READING_KEY))
        .agg(
            F.max("reading_id").alias("reading_id"),
            max_by("received_at", "reading_id").alias("received_at"),
            max_by("channels", "reading_id").alias("channels"),
            *[first(name).alias(name) for name in attribute_cols],
        )
        .select(*READING_KEY, "reading_id", "received_at", "channels", *attribute_cols)
    )


def select_complete_rows(telemetry: DataFrame) -> DataFrame:
    """Apply the filtering step of `clean_telemetry`, for jobs that shuffle by block and then call `drop_superseded`.

    If a count of the keys finds a block with too many duplicates, the whole input is deduplicated up front.
    """
    readings = clean_telemetry(telemetry)
    block = shiftright(CYCLE_COLUMN, BLOCK_BITS)
    if (
        telemetry.groupBy(*ENGINE_KEY, block)
        .count()
        .filter(col("count") > MAX_BLOCK_ROWS)
        .isEmpty()
    ):
        readings = telemetry.filter(is_complete()).withColumn(
            "channels", array(*CHANNEL_COLUMNS)
        )
    return readings.select(*READING_KEY, "reading_id", "channels")


def drop_superseded(
    df: DataFrame, ties: Sequence[Column] = (), together: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by engine, `block` and cycle, keeping the row with the highest id and using `ties` as tiebreakers.

    The output is partitioned and sorted as labelling and windowing require, so those steps add no shuffle.
    Input already partitioned by the `together` columns is not reshuffled. They must be constant within a block.
    """
    if "block" not in df.columns:
        df = df.withColumn("block", shiftright(CYCLE_COLUMN, BLOCK_BITS))
    block_window = Window.partitionBy(
        *together, *reversed(ENGINE_KEY), "block"
    ).orderBy(CYCLE_COLUMN, desc("reading_id"), *ties)
    is_first = ~lag(CYCLE_COLUMN).over(block_window).eqNullSafe(col(CYCLE_COLUMN))
    return df.withColumn("is_first", is_first).filter(col("is_first")).drop("is_first")


def select_incomplete_rows(telemetry: DataFrame) -> DataFrame:
    """Return the rows that `clean_telemetry` rejects as incomplete, with their `offending_columns`."""
    null_keys = [when(isnull(name), name) for name in ("unit_nr", CYCLE_COLUMN)]
    non_finite_channels = [
        when(F.abs(name) < math.inf, None).otherwise(name) for name in CHANNEL_COLUMNS
    ]
    offending_cols = array_compact(array(*null_keys, *non_finite_channels))
    return telemetry.filter(~is_complete()).withColumn(
        "offending_columns", offending_cols
    )


def filter_by_engines(readings: DataFrame, engines: DataFrame) -> DataFrame:
    """Semi-join the readings to `engines`, a DataFrame of engine keys.

    If `engines` is small enough, it is broadcast so that unmatched readings are dropped before any shuffle.
    Otherwise the join is salted to spread long histories across tasks.
    """
    if engines.count() <= MAX_BROADCAST_ROWS:
        return readings.join(broadcast(engines), engines.columns, "left_semi")
    return salted_join(
        readings, engines, engines.columns, spread_by=[CYCLE_COLUMN], how="left_semi"
    )


def join_engine_attributes(
    readings: DataFrame, attributes: DataFrame, engine: list[str], n_engines: int
) -> DataFrame:
    """Inner-join engine attributes to the readings. Like `filter_by_engines`, broadcast or salt based on `n_engines`."""
    if n_engines <= MAX_BROADCAST_ROWS:
        return readings.join(broadcast(attributes), engine)
    return salted_join(readings, attributes, engine, spread_by=[CYCLE_COLUMN])


def summarize_history_blocks(
    readings: DataFrame, engine: Sequence[str] = ENGINE_KEY
) -> DataFrame:
    """Return one row per engine and block, with the whole history's `first_cycle`, `last_cycle` and `readings` count.

    None of the aggregates are affected by duplicates, so Spark optimizes away the upstream deduplication.
    Cycles are counted with bitmaps because collecting them into sets would make Spark sort the readings.
    """
    engine_window = Window.partitionBy(*engine)
    cycle_bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod(CYCLE_COLUMN, lit(1 << WORD_BITS)).cast("int"),
    )
    word_stats = readings.groupBy(
        *engine, shiftright(CYCLE_COLUMN, WORD_BITS).alias("word")
    ).agg(
        F.min(CYCLE_COLUMN).alias("lowest"),
        F.max(CYCLE_COLUMN).alias("highest"),
        bit_count(bit_or(cycle_bit)).alias("cycles"),
    )
    return word_stats.groupBy(
        *engine, shiftright("word", BLOCK_BITS - WORD_BITS).alias("block")
    ).agg(
        F.min(F.min("lowest")).over(engine_window).alias("first_cycle"),
        F.max(F.max("highest")).over(engine_window).alias("last_cycle"),
        coalesce(F.sum(F.sum("cycles")).over(engine_window), lit(0)).alias("readings"),
    )


def _rank_engines_by_hash(
    blocks: DataFrame, engine: Sequence[str], seed: int
) -> DataFrame:
    """Return the blocks of train and test engines, with each engine's `position` in its fleet ranked by a seeded hash.

    The ranking is unbiased and, for a given seed, depends only on the set of engines.
    """
    ensure_checkpoint_dir(blocks.sparkSession)
    blocks = blocks.filter(col("split").isin("train", "test")).checkpoint()
    hashed_engines = (
        blocks.select(*engine)
        .distinct()
        .withColumn("draw", xxhash64(lit(seed), *engine))
    )
    fleet_key = [name for name in engine if name != "unit_nr"]
    ranked_engines = add_row_numbers(
        hashed_engines,
        fleet_key,
        ["draw", "unit_nr"],
        slice_by=shiftright("draw", 64 - SAMPLING_BUCKET_BITS),
    )
    return blocks.join(ranked_engines.drop("draw"), list(engine))


def assign_roles(
    blocks: DataFrame, engine: Sequence[str] = ENGINE_KEY, seed: int = SEED
) -> DataFrame:
    """Add each engine's `role` to its blocks: 'train', 'val' or 'test'. Other splits are dropped.

    Exactly 20% of each fleet's train engines, rounded up, are sampled as 'val', always leaving at least one for training.
    """
    n_validation = least(
        ceil(col("group_size") * VALIDATION_PERCENT / 100), col("group_size") - 1
    )
    role = when(
        (col("split") == "train") & (col("position") <= n_validation), "val"
    ).otherwise(col("split"))
    return _rank_engines_by_hash(blocks, engine, seed).select(
        *blocks.columns, role.alias("role")
    )


def assign_folds(blocks: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Assign each fleet's train engines to folds round-robin, and add the `fold` to their blocks.

    The fold is null for test engines and for fleets with fewer engines than folds. Other splits are dropped.
    """
    fold = when(
        (col("split") == "train") & (col("group_size") >= n_folds),
        (col("position") - 1) % n_folds,
    )
    return _rank_engines_by_hash(blocks, ENGINE_KEY, seed).select(
        *blocks.columns, fold.cast("int").alias("fold")
    )


def add_rul_labels(
    readings: DataFrame,
    blocks: DataFrame,
    sidecar: DataFrame | None,
    engine: Sequence[str] = ENGINE_KEY,
    together: Sequence[str] = (),
) -> DataFrame:
    """Add the remaining useful life labels, `rul` and `rul_capped`, to readings or segments.

    A train engine failed at its last cycle. A test engine is still running, and `sidecar`, keyed by
    the `engine` columns except the split, gives the cycles remaining after its last reading. The label
    is null if that value is missing, and for any other split. The other columns of `blocks` are passed
    through, and readings of engines missing from `blocks` are dropped. `together` lists partitioning
    columns present on both sides, which are added to the join key.
    """
    final_rul = when(col("split") == "train", 0)
    if sidecar is not None:
        sidecar_key = [name for name in engine if name != "split"]
        require_columns(sidecar.columns, [*sidecar_key, "rul"], "rul_sidecar")
        blocks = blocks.join(sidecar.select(*sidecar_key, "rul"), sidecar_key, "left")
        final_rul = final_rul.when(col("split") == "test", col("rul"))
    if "block" not in readings.columns:
        readings = readings.withColumn("block", shiftright(CYCLE_COLUMN, BLOCK_BITS))

    # Force the join strategy: Spark underestimates the size of rows with arrays and might broadcast the readings.
    return (
        readings.join(blocks.hint("shuffle_hash"), [*together, *engine, "block"])
        .withColumn("rul", col("last_cycle") - col(CYCLE_COLUMN) + final_rul)
        .withColumn(
            "rul_capped", when(col("rul") > RUL_CAP, RUL_CAP).otherwise(col("rul"))
        )
    )


def segment_histories(
    readings: DataFrame, lookback: int, engine: Sequence[str] = ENGINE_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split histories into segments that each include up to `lookback` preceding readings.

    Returns the segment rows and a block summary matching `summarize_history_blocks`. In the segment rows, `block`
    identifies the segment, `lead_in` flags the lookback rows, and `rows_skipped` counts the engine's readings
    before the segment. Attributes joined through the blocks reuse the segments' shuffle.
    """
    ensure_checkpoint_dir(readings.sparkSession)
    readings_with_block = readings.withColumn(
        "block", shiftright(CYCLE_COLUMN, BLOCK_BITS)
    )

    # The first pass shuffles only cycle numbers to find each block's size, last cycles and following blocks.
    engine_window = Window.partitionBy(*engine)
    ordered_window = engine_window.orderBy("block")
    segment_struct = struct(
        col("block").alias("segment"), col("rows_before").alias("segment_start")
    )
    block_stats = (
        readings_with_block.groupBy(*engine, "block")
        .agg(sort_array(collect_set(CYCLE_COLUMN), asc=False).alias("cycles"))
        .select(
            *engine,
            "block",
            size("cycles").alias("rows"),
            array_min("cycles").alias("lowest"),
            F.slice("cycles", 1, lookback + 1).alias("tail"),
        )
        .withColumn("rows_before", F.sum("rows").over(ordered_window) - col("rows"))
        .withColumns(
            {
                "ahead": collect_list(segment_struct).over(
                    ordered_window.rowsBetween(0, lookback)
                ),
                "first_cycle": F.min("lowest").over(engine_window),
                "last_cycle": F.max(col("tail")[0]).over(engine_window),
                "readings": F.sum("rows").over(engine_window),
            }
        )
        .checkpoint()
    )

    # A route maps a block's readings, starting at `from_cycle`, to a segment. Single-block engines need no routes.
    is_own_segment = col("segment") == col("block")
    rows_needed = lookback - (col("segment_start") - col("rows_before") - col("rows"))
    first_needed_cycle = element_at(
        "tail", least(rows_needed, size("tail")).cast("int")
    )
    routes = (
        block_stats.filter(
            shiftright("first_cycle", BLOCK_BITS)
            != shiftright("last_cycle", BLOCK_BITS)
        )
        .select("*", inline("ahead"))
        .filter(is_own_segment | (rows_needed > 0))
        .select(
            *engine,
            "block",
            "segment",
            when(is_own_segment, col("lowest"))
            .otherwise(first_needed_cycle)
            .alias("from_cycle"),
            greatest(col("segment_start") - lookback, lit(0)).alias("rows_skipped"),
        )
    )
    join_strategy = (
        "broadcast" if routes.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    segments = (
        readings_with_block.join(routes.hint(join_strategy), [*engine, "block"], "left")
        .filter(col("from_cycle").isNull() | (col(CYCLE_COLUMN) >= col("from_cycle")))
        .select(
            *readings.columns,
            coalesce("segment", "block").alias("block"),
            coalesce(~is_own_segment, lit(False)).alias("lead_in"),
            coalesce("rows_skipped", lit(0)).alias("rows_skipped"),
        )
    )
    return segments, block_stats.select(
        *engine, "block", "first_cycle", "last_cycle", "readings"
    )


def clean_and_segment(
    telemetry: DataFrame, lookback: int
) -> tuple[DataFrame, DataFrame]:
    """Clean and segment telemetry, shuffling the channels only once for both steps and all downstream ones."""
    segments, blocks = segment_histories(select_complete_rows(telemetry), lookback)
    return drop_superseded(segments), blocks


def repartition_segments(segments: DataFrame) -> DataFrame:
    """Repartition segments without `dataset` in the key, so that copies under other dataset names need no shuffle."""
    return segments.repartition("unit_nr", "split", "block")


def build_strided_windows(
    segments: DataFrame,
    value_col: str,
    length: int,
    stride: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row for the window at every `stride`-th reading, with `length` values of `value_col` as `window_values`.

    Each row also has the engine key, `end_cycle`, `start_cycle` and the `keep` columns of the last reading. Readings
    are first grouped into *panes* that run from one window start to the next (Li et al. 2005). Windows are built from
    consecutive panes, which avoids materializing those the stride skips. The segments need a lookback of `length - 1`.
    """
    if length < 1 or stride < 1:
        raise ValueError("the length and the stride of windows must be at least 1")
    n_preceding_panes, last_offset = divmod(length - 1, stride)
    segment_key = [*reversed(ENGINE_KEY), "block"]
    position = (
        col("rows_skipped")
        + F.row_number().over(Window.partitionBy(*segment_key).orderBy(CYCLE_COLUMN))
        - 1
    )
    offset = col("position") % stride
    window_end = when(
        (offset == last_offset) & ~col("lead_in"),
        struct(col(CYCLE_COLUMN).alias("end_cycle"), *keep),
    )
    panes = (
        segments.withColumn("position", position)
        .filter(offset < length)
        .groupBy(*segment_key, (col("position") - offset).alias("pane_start"))
        .agg(
            sort_array(collect_list(struct(CYCLE_COLUMN, value_col)))[value_col].alias(
                "pane"
            ),
            F.min(CYCLE_COLUMN).alias("first_cycle"),
            first(window_end, ignorenulls=True).alias("ending"),
        )
    )
    segment_window = Window.partitionBy(*segment_key).orderBy("pane_start")
    merged_panes = flatten(
        collect_list("pane").over(segment_window.rowsBetween(-n_preceding_panes, 0))
    )
    return (
        panes.withColumns(
            {
                "start_cycle": lag("first_cycle", n_preceding_panes).over(
                    segment_window
                ),
                "joined": merged_panes,
            }
        )
        .filter(col("ending").isNotNull() & col("start_cycle").isNotNull())
        .select(
            *ENGINE_KEY,
            "ending.*",
            "start_cycle",
            F.slice("joined", 1, length).alias("window_values"),
        )
    )


def map_windows(
    segments: DataFrame,
    value_col: str,
    length: int,
    func: Callable[[str, np.ndarray], Sequence[np.ndarray]],
    output_schema: str,
    *,
    keep: Sequence[str] = (),
    stride: int = 1,
    first_end: Column | None = None,
    engine: Sequence[str] = ENGINE_KEY,
    prepare: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Apply `func` to sliding windows of `length` readings of the array column `value_col`, returning a row per window.

    Spark partitions and sorts the segments, which need a lookback of `length - 1` readings. Windows are
    built only inside tasks, so each reading is shuffled once rather than once per window.
    `func(dataset, windows)` takes an array of shape (windows, length, channels) and returns one array
    per column of `output_schema`. Each output row also has the engine key, `end_cycle`, `start_cycle`
    and the `keep` columns of the window's last reading. `prepare` optionally preprocesses the `value_col`
    and `keep` columns of each batch of readings.

    An engine's first window ends at reading number `first_end` (default `length`), and later ones follow
    every `stride` readings. If `first_end` is below `length`, only that many trailing rows of a window are valid.
    """
    if length < 1 or stride < 1:
        raise ValueError("the length and the stride of windows must be at least 1")
    segment_key = [*reversed(engine), "block"]
    segment_window = Window.partitionBy(*segment_key).orderBy(CYCLE_COLUMN)
    row_number = F.row_number().over(segment_window)
    rows_since_first_end = (
        col("rows_skipped") + row_number - (length if first_end is None else first_end)
    )
    ends_window = (
        when(
            col("lead_in")
            | (rows_since_first_end < 0)
            | (rows_since_first_end % stride != 0),
            False,
        )
        .when((row_number >= length) | (col("rows_skipped") == 0), True)
        .otherwise(
            raise_error(
                f"the segments' lead-in is too short for windows of {length} readings"
            )
        )
    )
    passthrough_cols = [*engine, "end_cycle", "start_cycle", *keep]
    sorted_readings = (
        segments.withColumns(
            {
                "ends_window": ends_window,
                "start_cycle": lag(CYCLE_COLUMN, length - 1).over(segment_window),
            }
        )
        .sortWithinPartitions(*segment_key, CYCLE_COLUMN)
        .withColumnRenamed(CYCLE_COLUMN, "end_cycle")
        .select(*passthrough_cols, "ends_window", value_col)
    )
    schema = StructType(
        [
            *sorted_readings.select(*passthrough_cols).schema,
            *StructType.fromDDL(output_schema),
        ]
    )
    column_names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookback_values = None
        for batch in map(prepare, batches) if prepare else batches:
            batch_values = to_tensor(batch[value_col])
            if lookback_values is None:
                lookback_values = np.zeros((length - 1, batch_values.shape[1]))
            buffer = np.concatenate([lookback_values, batch_values])
            lookback_values = buffer[batch.num_rows :]

            # Entry i of this view is the window that ends at row i of the batch.
            windows = sliding_window_view(buffer, (length, buffer.shape[1]))[:, 0]
            is_end = to_tensor(batch["ends_window"])
            passthrough_batch = batch.select(passthrough_cols)
            for dataset, indices in group_indices_by_value(batch["dataset"]):
                end_indices = indices[is_end[indices]]
                for chunk_start in range(0, len(end_indices), WINDOWS_PER_CALL):
                    chunk_indices = end_indices[
                        chunk_start : chunk_start + WINDOWS_PER_CALL
                    ]
                    output_arrays = [
                        from_tensor(output)
                        for output in func(dataset, windows[chunk_indices])
                    ]
                    yield pa.record_batch(
                        [
                            *passthrough_batch.take(chunk_indices).columns,
                            *output_arrays,
                        ],
                        names=column_names,
                    )

    return sorted_readings.mapInArrow(process_partition, schema)
