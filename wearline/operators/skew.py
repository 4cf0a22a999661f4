"""Row numbering, join and aggregation operators for data with skewed keys."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wearline.sources.storage import ensure_checkpoint_dir

ROWS_PER_SALT = 10_000
# Caps the size of the broadcast hot key list. Any key outside the top 1,000 has under 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Partial sums are merged on the executors, `FAN_IN` at a time, until the data to collect fits this limit.
MAX_COLLECTED_BYTES = 16 << 20
FAN_IN = 32
PARTIAL_SUMS_SCHEMA = "slot int, key string, total binary"

# Maps a record batch to (key, array) pairs to be summed by key.
BatchAggregator = Callable[[pa.RecordBatch], Iterable[tuple[str, np.ndarray]]]


def add_row_numbers(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    A plain `row_number` sorts a whole group in one task. This splits each group into contiguous slices of
    the sort order, numbers them in parallel, and offsets each by the row count of the preceding slices.
    `slice_by` must be non-decreasing in the sort order and bound the slice size. If omitted, range partitioning
    produces balanced slices, which are checkpointed because Spark resamples the boundaries on each evaluation.
    """
    if slice_by is None:
        ensure_checkpoint_dir(rows.sparkSession)
        sliced = (
            rows.repartitionByRange(*group_cols, *order_cols)
            .withColumn("slice", spark_partition_id())
            .checkpoint()
        )
    else:
        sliced = rows.withColumn("slice", slice_by)

    group_window = Window.partitionBy(*group_cols)
    offsets = (
        sliced.groupBy(*group_cols, "slice")
        .count()
        .select(
            *group_cols,
            "slice",
            (F.sum("count").over(group_window.orderBy("slice")) - col("count")).alias(
                "rows_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    return sliced.join(offsets.hint("shuffle_hash"), [*group_cols, "slice"]).select(
        *rows.columns,
        (col("rows_before") + row_number().over(slice_window)).alias("position"),
        "group_size",
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    most_per_key: float = math.inf,
) -> DataFrame:
    """Join potentially skewed `rows` to `lookup`, which has few rows per join key.

    Hot keys are salted with a hash of the `spread_by` columns, and their lookup rows are replicated
    once per salt. Other keys are not salted, so `lookup` barely grows. Rows with a null key never match
    and can go to any partition. Supports inner, left, semi and anti joins. Pass a known upper bound
    on rows per key as `most_per_key`; hot key detection is skipped if it is at most `rows_per_salt`.
    """
    join_keys = list(join_keys)
    if most_per_key <= rows_per_salt:
        return rows.join(lookup, join_keys, how)
    hot_keys_table = (
        rows.groupBy(*join_keys)
        .agg(ceil(count("*") / rows_per_salt).alias("salts"))
        .filter(col("salts") > 1)
        .orderBy(desc("salts"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if hot_keys_table.num_rows == 0:
        return rows.join(lookup, join_keys, how)

    hot_keys = broadcast(rows.sparkSession.createDataFrame(hot_keys_table))
    num_salts = coalesce("salts", lit(1))
    row_hash = xxhash64(*spread_by)
    has_null_key = array_contains(array(*[isnull(name) for name in join_keys]), True)
    salted_rows = rows.join(hot_keys, join_keys, "left").withColumn(
        "salt", when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    )
    salted_lookup = lookup.join(hot_keys, join_keys, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("salts")
        .join(salted_lookup.drop("salts"), [*join_keys, "salt"], how)
        .drop("salt")
    )


def sum_arrays(
    rows: DataFrame, measure: BatchAggregator, result_values: int
) -> dict[str, np.ndarray]:
    """Apply `measure` to every batch and sum the resulting arrays by key, as one pass of model fitting.

    Each task computes partial sums, which are merged by tree aggregation so the data collected to the
    driver does not grow with cluster size. Sums are returned as flat float64 arrays. `result_values` is
    the approximate total number of elements in the result.
    """

    def sum_by_key(pairs: Iterable[tuple[object, np.ndarray]]) -> dict:
        totals = {}
        for key, values in pairs:
            if key in totals:
                totals[key] += values
            else:
                totals[key] = values.astype(np.float64)
        return totals

    def to_record_batches(
        totals: dict[tuple[int, str], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        for (slot, key), total in totals.items():
            yield pa.record_batch(
                {
                    "slot": pa.array([slot], pa.int32()),
                    "key": [key],
                    "total": [total.tobytes()],
                }
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = TaskContext.get().partitionId()
        return to_record_batches(
            sum_by_key(
                ((slot, key), values)
                for batch in batches
                for key, values in measure(batch)
            )
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = (row for batch in batches for row in batch.to_pylist())
        return to_record_batches(
            sum_by_key(
                ((row["slot"], row["key"]), np.frombuffer(row["total"])) for row in sums
            )
        )

    partial_sums, num_slots = (
        rows.mapInArrow(sum_partition, PARTIAL_SUMS_SCHEMA),
        rows.rdd.getNumPartitions(),
    )
    while (
        num_slots > 1
        and (
            target_partitions := math.ceil(
                num_slots * 8 * result_values / MAX_COLLECTED_BYTES
            )
        )
        > 1
    ):
        # Task startup costs more than merging a few sums, so target about `MAX_COLLECTED_BYTES` per partition.
        partial_sums = (
            partial_sums.withColumn("slot", floor(col("slot") / FAN_IN).cast("int"))
            .repartition(min(num_slots, target_partitions), "slot", "key")
            .mapInArrow(merge_partial_sums, PARTIAL_SUMS_SCHEMA)
        )
        num_slots = math.ceil(num_slots / FAN_IN)
    return sum_by_key(
        (row.key, np.frombuffer(row.total)) for row in partial_sums.collect()
    )
