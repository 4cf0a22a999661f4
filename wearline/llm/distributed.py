"""Multi-stage Spark algorithms shared by the corpus jobs: running totals and connected components."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    spark_partition_id,
    xxhash64,
)

from wearline.sources.storage import ensure_checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Distributed graph contraction runs until at most this many edges (16 MB) remain.
EDGES_PER_TASK = 1_000_000


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared checkpoint directory and have Spark clean up its shuffle files.

    Shuffle files otherwise remain until garbage collection, so a job needs disk space for all its stages
    at once. Losing an executor does not trigger recomputation of anything before the checkpoint.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # Spark reads this setting at DataFrame creation, so create a new one with select("*").
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, original_setting)


def running_totals(
    df: DataFrame, group_col: str, order_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Add `total_before`, the sum of `weight_col` over the preceding rows in the same non-null group.

    `order_cols` must be unique within a group. Range partitioning splits large groups so they can be
    summed in parallel, and only the partition totals are accumulated across a whole group.
    """
    partitioned_df = checkpoint_and_release_shuffle(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "slice", spark_partition_id()
        )
    )
    partition_offsets = (
        partitioned_df.groupBy(group_col, "slice")
        .agg(F.sum(weight_col).alias("total"))
        .withColumn(
            "carried",
            F.sum("total").over(Window.partitionBy(group_col).orderBy("slice"))
            - col("total"),
        )
    )
    local_prefix_sum = F.sum(weight_col).over(
        Window.partitionBy(group_col, "slice").orderBy(*order_cols)
    ) - col(weight_col)
    return partitioned_df.join(
        partition_offsets.drop("total"), [group_col, "slice"]
    ).select(*df.columns, (col("carried") + local_prefix_sum).alias("total_before"))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node (0 to `n_nodes` - 1) of an in-memory graph with the smallest node in its component."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = local_connected_components(len(nodes), *node_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "parent": nodes[roots]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`left`, `right`) with its component's smallest node as `component_id`.

    Each contraction merges every node into the first-ranked node in its neighbourhood and keeps the edges between
    merged nodes. The first round ranks by id, which resolves stars and cliques immediately. Later rounds rank by
    a reseeded hash, which shrinks any graph by a constant factor (randomised contraction, Bögeholz et al. 2020).
    Neighbour selection uses partial aggregation, so high-degree nodes cause no skew. Once at most
    `edges_per_task` edges remain, they are resolved in a single task. Self-loops are ignored.
    """
    edges = checkpoint_and_release_shuffle(
        edges.select("left", "right").filter(col("left") != col("right")).distinct()
    )
    contractions = []
    while not contractions or edges.count() > edges_per_task:
        neighbours = edges.select(
            explode(array("left", "right")).alias("node"),
            array("left", "right").alias("ends"),
        ).select("node", explode("ends").alias("other"))
        priority = (
            xxhash64("other", lit(len(contractions))) if contractions else col("other")
        )
        parents = checkpoint_and_release_shuffle(
            neighbours.groupBy("node").agg(min_by("other", priority).alias("parent"))
        )
        contractions.append(parents)
        edges = checkpoint_and_release_shuffle(
            edges.join(parents.toDF("left", "a"), "left")
            .join(parents.toDF("right", "b"), "right")
            .filter(col("a") != col("b"))
            .select(least("a", "b").alias("left"), greatest("a", "b").alias("right"))
            .distinct()
        )

    labels = edges.repartition(1).mapInArrow(
        _label_partition_components, "node long, parent long"
    )
    for parents in reversed(contractions):
        labels = parents.join(labels.toDF("parent", "root"), "parent", "left").select(
            "node", coalesce("root", "parent").alias("parent")
        )
    if len(contractions) > 1:
        # Hash-based contractions label a component with an arbitrary member, so relabel with the smallest node.
        labels = checkpoint_and_release_shuffle(labels)
        min_nodes = checkpoint_and_release_shuffle(
            labels.groupBy("parent").agg(F.min("node").alias("smallest"))
        )
        labels = labels.join(min_nodes, "parent").select("node", "smallest")
    return labels.toDF("node", "component_id")
