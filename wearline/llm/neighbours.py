"""Find near-duplicate embeddings by NN-descent (Dong, Charikar and Li 2011).

Each vector keeps a list of its nearest neighbours found so far. A neighbour of a neighbour is likely a
neighbour too, so pairwise comparisons within each neighbourhood improve the lists:

1. Initialize the neighbour lists from the leaves of a few random-projection trees.
2. Join forward and reverse neighbourhoods to their vectors and compare them. Repeat until the number of
   links (neighbours with a cosine similarity at or above the threshold) converges.
3. Double a list's capacity whenever links would fill it, so no link is ever evicted.
4. Audit recall against a brute-force search for a sample of vectors, and continue with new trees if it is
   too low. If the sample has too few links for a reliable estimate, inject synthetic neighbours just
   above the threshold, where links are hardest to find, and check recall on those as well.

Identical vectors are deduplicated first. A group of m distinct near-duplicates has O(m^2) links and cost.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_min,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wearline.functions.numeric import (
    from_tensor,
    group_indices_by_value,
    to_tensor,
    l2_normalize_rows,
)
from wearline.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_bounds,
    rebatch_by_group,
)
from wearline.llm.distributed import (
    connected_components,
    checkpoint_and_release_shuffle,
)
from wearline.schema import SEED

log = logging.getLogger(__name__)

THRESHOLD = 0.93
NUM_NEIGHBOURS = 8
TREES = 6
LEAF_SIZE = 64
# Larger leaves and neighbourhoods are split into parts of about this many vectors for comparison.
PART_SIZE = 1024
# NN-descent has converged when an iteration adds at most this fraction of the links.
CONVERGENCE_TOLERANCE = 0.001
MAX_ITERATIONS = 30
# The recall audit samples about this many vectors or this fraction of them, whichever is larger.
AUDIT_VECTORS = 2000
AUDIT_SHARE = 0.02
# Approximate number of vectors per tile side in the audit's brute-force comparison.
AUDIT_TILE = 8192
# Required recall, and the number of standard errors by which a sample estimate must exceed it.
MIN_RECALL = 0.98
STANDARD_ERRORS = 3
# Maximum number of synthetic neighbours, and the margin that keeps them above the threshold despite rounding.
NUM_SYNTHETIC_NEIGHBOURS = 4000
SYNTHETIC_COSINE_MARGIN = 1e-5
NEIGHBOUR_LISTS_SCHEMA = "node long, neighbours array<long>, cosines array<double>"


def _to_list_array(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def _assign_tree_leaves(
    points: DataFrame, trees: range, leaf_size: int, part_size: int, seed: int
) -> DataFrame:
    """Return (`cell`, `node`) rows that bucket vectors by the signs of each tree's random projections."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, indices in group_indices_by_value(
                batch["vector"].value_lengths()
            ):
                rows = batch.take(indices)
                for tree in trees:
                    planes = np.random.default_rng([seed, tree]).standard_normal(
                        (dimensions, 40)
                    )
                    sign_bits = (to_tensor(rows["vector"]) @ planes > 0) @ (
                        1 << np.arange(40)
                    )
                    columns = {
                        "space": rows["space"],
                        "node": rows["node"],
                        "sides": sign_bits,
                    }
                    yield pa.record_batch({**columns, "tree": np.full(len(rows), tree)})

    depth = greatest(ceil(log2(count("*") / leaf_size)), lit(0))
    leaf_counts = checkpoint_and_release_shuffle(
        points.groupBy("space").agg(F.pow(2, depth).cast("long").alias("n_leaves"))
    )
    leaves = checkpoint_and_release_shuffle(
        points.mapInArrow(project, "space long, node long, sides long, tree long")
        .join(leaf_counts, "space")
        .select(
            xxhash64("space", "tree", col("sides") % col("n_leaves")).alias("cell"),
            "node",
        )
    )
    # Initial candidates need not be exhaustive, so an oversized leaf is simply split by hash.
    return _split_large_cells(leaves, part_size).select(
        xxhash64("cell", "part").alias("cell"), "node"
    )


def _split_large_cells(members: DataFrame, part_size: int) -> DataFrame:
    """Add `parts`, the number of parts each cell is split into, and each member's hash-assigned `part`."""
    n_parts = ceil(count("*") / part_size).alias("parts")
    large_cells = checkpoint_and_release_shuffle(
        members.groupBy("cell").agg(n_parts).filter(col("parts") > 1)
    )
    return (
        members.join(large_cells, "cell", "left")
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64("cell", "node"), "parts"))
    )


def _neighbourhoods(graph: DataFrame, part_size: int) -> DataFrame:
    """Return (`cell`, `node`) rows that group each updated node with its forward and reverse neighbours.

    Near-duplicates share most of their neighbours, so these are grouped under the smallest linked id.
    Links are symmetric, so only neighbours below the threshold need reverse edges.
    """
    links = F.slice("neighbours", 1, col("n_links"))
    changed = graph.filter(col("changed")).withColumn(
        "hub", least("node", array_min(links))
    )
    forward = changed.select(
        col("hub").alias("cell"), explode(array_append("neighbours", col("node")))
    )
    reverse = changed.select(
        explode(F.slice("neighbours", col("n_links") + 1, NUM_NEIGHBOURS)), "node"
    )
    members = checkpoint_and_release_shuffle(
        forward.union(reverse).toDF("cell", "node").distinct()
    )
    # Split an oversized neighbourhood into one cell per pair of parts.
    return (
        _split_large_cells(members, part_size)
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .filter((col("other") != col("part")) | (col("parts") == 1))
        .select(
            xxhash64("cell", least("part", "other"), greatest("part", "other")).alias(
                "cell"
            ),
            "node",
        )
    )


def _compare_cells(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each node's links and nearest neighbours within a cell as candidates, batching cells by shape."""
    for rows, bounds in rebatch_by_group(batches, "cell"):
        nodes = rows["node"].to_numpy()
        shapes = np.column_stack(
            [np.diff(bounds), rows["vector"].value_lengths().to_numpy()[bounds[:-1]]]
        )
        for size, dimensions in np.unique(shapes[shapes[:, 0] > 1], axis=0):
            members = bounds[:-1][
                (shapes == (size, dimensions)).all(axis=1), None
            ] + np.arange(size)
            unit_vectors = l2_normalize_rows(
                to_tensor(rows["vector"].take(members.ravel()))
            ).reshape(-1, size, dimensions)
            cosines = unit_vectors @ unit_vectors.transpose(0, 2, 1)
            cosines[:, range(size), range(size)] = -np.inf

            k = min(NUM_NEIGHBOURS, size - 1)
            is_candidate = cosines >= np.minimum(
                np.partition(cosines, -k)[:, :, [-k]], threshold
            )
            counts = is_candidate.sum(axis=2).ravel()
            neighbours = np.broadcast_to(nodes[members][:, None], cosines.shape)
            yield pa.record_batch(
                {
                    "node": nodes[members.ravel()],
                    "neighbours": _to_list_array(counts, neighbours[is_candidate]),
                    "cosines": _to_list_array(counts, cosines[is_candidate]),
                }
            )


def _merge_neighbour_lists(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Merge new candidates into each node's existing neighbour list, which must precede them in the input."""
    for rows, bounds in rebatch_by_group(batches, "node"):
        n_nodes = len(bounds) - 1
        lengths = rows["neighbours"].value_lengths().to_numpy()
        node_indices = np.repeat(
            np.repeat(np.arange(n_nodes), np.diff(bounds)), lengths
        )
        is_new = np.repeat(rows["proposed"].to_numpy(zero_copy_only=False), lengths)
        neighbours = rows["neighbours"].flatten().to_numpy()
        cosines = rows["cosines"].flatten().to_numpy()

        order = np.lexsort((neighbours, node_indices))
        order = order[run_bounds(node_indices[order], neighbours[order])[:-1]]
        order = order[np.lexsort((-cosines[order], node_indices[order]))]
        n_candidates = np.bincount(node_indices[order], minlength=n_nodes)
        n_links = np.bincount(
            node_indices[order[cosines[order] >= threshold]], minlength=n_nodes
        )

        capacity = np.full(n_nodes, NUM_NEIGHBOURS)
        while (is_full := n_links >= capacity).any():
            capacity[is_full] *= 2
        counts = np.minimum(n_candidates, capacity)
        selected = order[concat_ranges(counts_to_offsets(n_candidates)[:-1], counts)]
        yield pa.record_batch(
            {
                "node": rows["node"].take(bounds[:-1]),
                "neighbours": _to_list_array(counts, neighbours[selected]),
                "cosines": _to_list_array(counts, cosines[selected]),
                "n_links": n_links.astype(np.int32),
                "changed": np.bincount(
                    node_indices[selected], is_new[selected], n_nodes
                )
                > 0,
            }
        )


def _refine_graph(
    graph: DataFrame | None, cells: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Compare the vectors within each cell and return the updated neighbour lists."""
    neighbour_lists = (
        cells.join(points.select("node", "vector"), "node")
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
        .mapInArrow(
            partial(_compare_cells, threshold=threshold), NEIGHBOUR_LISTS_SCHEMA
        )
        .withColumn("proposed", lit(True))
    )
    if graph is not None:
        neighbour_lists = neighbour_lists.union(
            graph.select("node", "neighbours", "cosines", lit(False))
        )
    return checkpoint_and_release_shuffle(
        neighbour_lists.repartition("node")
        .sortWithinPartitions("node", "proposed")
        .mapInArrow(
            partial(_merge_neighbour_lists, threshold=threshold),
            f"{NEIGHBOUR_LISTS_SCHEMA}, n_links int, changed boolean",
        )
    )


def _count_true_links(
    sample: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Count each sampled `node`'s `true_links` by brute force within its `space`, omitting nodes with none."""

    def count_links(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        matches = np.zeros(len(queries), np.int64)
        if len(queries) and len(candidates):
            query_vectors, candidate_vectors = (
                l2_normalize_rows(to_tensor(table["vector"].combine_chunks()))
                for table in (queries, candidates)
            )
            for block in np.array_split(
                candidate_vectors, len(candidate_vectors) // PART_SIZE + 1
            ):
                matches += (query_vectors @ block.T >= threshold).sum(axis=1)
        return pa.table({"node": queries["node"], "matches": matches})

    n_blocks = ceil(count("*") / AUDIT_TILE)
    block_counts = checkpoint_and_release_shuffle(
        sample.groupBy("space")
        .agg(n_blocks.alias("query_blocks"))
        .join(points.groupBy("space").agg(n_blocks.alias("row_blocks")), "space")
    )
    queries = sample.join(block_counts, "space").select(
        "space",
        pmod(xxhash64("node"), "query_blocks"),
        explode(sequence(lit(0), col("row_blocks") - 1)),
        "node",
        "vector",
    )
    candidates = points.join(block_counts, "space").select(
        "space",
        explode(sequence(lit(0), col("query_blocks") - 1)),
        pmod(xxhash64("node"), "row_blocks"),
        "node",
        "vector",
    )
    tile_keys = ["space", "query_block", "row_block"]
    return checkpoint_and_release_shuffle(
        queries.toDF(*tile_keys, "node", "vector")
        .groupBy(*tile_keys)
        .cogroup(candidates.toDF(*tile_keys, "node", "vector").groupBy(*tile_keys))
        .applyInArrow(count_links, "node long, matches long")
        .groupBy("node")
        .agg((F.sum("matches") - 1).alias("true_links"))
        .filter(col("true_links") > 0)
    )


def generate_synthetic_neighbours(
    points: DataFrame, threshold: float, seed: int
) -> DataFrame:
    """Generate points with unused ids, each rotated from a random `origin` to a cosine just above `threshold`."""
    cosine = min(threshold + SYNTHETIC_COSINE_MARGIN, 1.0)

    def rotate_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, indices in group_indices_by_value(
                batch["vector"].value_lengths()
            ):
                rows = batch.take(indices)
                unit_vectors, origins = l2_normalize_rows(
                    to_tensor(rows["vector"])
                ), rows["node"].to_numpy().view(np.uint64)
                noise = np.array(
                    [
                        np.random.default_rng([seed, origin]).normal(size=dimensions)
                        for origin in origins
                    ]
                )
                orthogonal = l2_normalize_rows(
                    noise
                    - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
                )
                rotated = (
                    cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
                ).astype(np.float32)
                yield pa.record_batch(
                    {
                        "space": rows["space"],
                        "origin": rows["node"],
                        "vector": from_tensor(rotated),
                    }
                )

    return checkpoint_and_release_shuffle(
        points.orderBy(xxhash64(lit(seed), "node"))
        .limit(NUM_SYNTHETIC_NEIGHBOURS)
        .mapInArrow(rotate_vectors, "space long, origin long, vector array<float>")
        .withColumn("node", xxhash64("origin"))
        .join(points.select("node"), "node", "left_anti")
    )


class RecallAudit:
    """Measure recall against a random sample's ground-truth links, adding synthetic neighbours if those are few.

    The graph must be built on this audit's `points`, which include the synthetic neighbours. All pairs are compared
    only if the table is no larger than the sample size, or `min_recall` is too close to 1 to verify by sampling.
    """

    def __init__(
        self, points: DataFrame, threshold: float, min_recall: float, seed: int
    ):
        self.points = points
        self.min_recall = min_recall
        self.planted = None
        n_points = max(points.count(), 1)
        can_sample = self._is_certain(1.0, min(n_points, NUM_SYNTHETIC_NEIGHBOURS))
        self.share = max(AUDIT_SHARE, AUDIT_VECTORS / n_points) if can_sample else 1.0
        sample_hash = pmod(xxhash64("node", lit(seed)), lit(1 << 32)) / (1 << 32)
        self.truth = _count_true_links(
            points.filter(sample_hash < self.share), points, threshold
        )
        # Both nodes of a pair may be sampled, in which case they count as one observation.
        self.observations = self.truth.count() / 2
        if self.share < 1 and not self._is_certain(
            (1 + min_recall) / 2, self.observations
        ):
            self.planted = generate_synthetic_neighbours(points, threshold, seed)
            self.points = points.unionByName(self.planted.drop("origin"))

    def _is_certain(self, recall: float, observations: float) -> bool:
        """Return whether the Wilson lower confidence bound of the measured recall exceeds `min_recall`."""
        std_dev = math.sqrt(self.min_recall * (1 - self.min_recall))
        return (recall - self.min_recall) * math.sqrt(
            observations
        ) > STANDARD_ERRORS * std_dev

    def real_links(self, graph: DataFrame) -> DataFrame:
        """Return the graph's links (`node`, `other`, `cosine`), excluding those with a synthetic endpoint."""
        links = F.slice(arrays_zip("neighbours", "cosines"), 1, col("n_links"))
        links = graph.select("node", inline(links).alias("other", "cosine"))
        for endpoint in ("other", "node") if self.planted is not None else ():
            links = links.join(
                broadcast(self.planted.select(col("node").alias(endpoint))),
                endpoint,
                "left_anti",
            )
        return links

    def measure(self, graph: DataFrame) -> tuple[float, bool]:
        """Return the graph's recall and whether it passes the audit.

        Sample recall is averaged over the vectors that have links, so a few large groups cannot hide missed pairs.
        With synthetic neighbours, the lower of the sample recall and the synthetic recall is returned.
        """
        found_counts = (
            self.real_links(graph.join(self.truth, "node", "left_semi"))
            .groupBy("node")
            .count()
        )
        node_recall = coalesce("count", lit(0)) / col("true_links")
        (recall,) = (
            self.truth.join(found_counts, "node", "left")
            .agg(coalesce(avg(node_recall), lit(1.0)))
            .first()
        )
        if self.planted is None:
            return recall, (
                recall >= self.min_recall
                if self.share >= 1
                else self._is_certain(recall, self.observations)
            )
        n_synthetic, n_found = (
            self.planted.join(graph, "node", "left")
            .agg(count("*"), count_if(array_contains("neighbours", col("origin"))))
            .first()
        )
        log.info(
            "Audit: recall %.4f in the sample, %d of %d planted partners",
            recall,
            n_found,
            n_synthetic,
        )
        synthetic_recall = n_found / max(n_synthetic, 1)
        return min(
            recall, synthetic_recall
        ), recall >= self.min_recall and self._is_certain(synthetic_recall, n_synthetic)


def run_nn_descent(
    points: DataFrame,
    threshold: float,
    min_recall: float,
    leaf_size: int,
    part_size: int,
    seed: int,
) -> tuple[DataFrame, float]:
    """Return bidirectional links (`node`, `other`, `cosine`) among distinct points per `space`, and their audited recall."""
    audit = RecallAudit(points, threshold, min_recall, seed)
    points = audit.points
    graph = None
    n_links = 0
    recall = 0.0
    needs_seeding = True
    for iteration in range(MAX_ITERATIONS):
        if needs_seeding:
            cells = _assign_tree_leaves(
                points,
                range(iteration * TREES, (iteration + 1) * TREES),
                leaf_size,
                part_size,
                seed,
            )
        else:
            cells = _neighbourhoods(graph, part_size)
        graph = _refine_graph(graph, cells, points, threshold)
        prev_n_links = n_links
        n_links = audit.real_links(graph).count()
        log.info("Step %d: %d links", iteration, n_links // 2)

        needs_seeding = (
            not needs_seeding
            and n_links - prev_n_links <= CONVERGENCE_TOLERANCE * n_links
        )
        if needs_seeding:
            recall, audit_passed = audit.measure(graph)
            if audit_passed:
                return audit.real_links(graph), recall
    raise RuntimeError(
        f"the descent did not settle at a recall of {min_recall}; the last audit found {recall:.3f}"
    )


def deduplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    min_recall: float = MIN_RECALL,
    leaf_size: int = LEAF_SIZE,
    part_size: int = PART_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, a `kept` flag and the run's `audited_recall` for each vector.

    Two vectors (`vec_id`, `embedding`, `label`) are linked if the search finds they have the same label and
    dimension and a cosine similarity of at least `threshold`, in double precision. Each connected component is
    identified by its smallest id, and that vector is kept. The job fails if recall does not reach `min_recall`.

    Null, zero, non-finite and unlabelled vectors have no links. Rows with the same id are deduplicated to
    the maximum by label and embedding. Rows with a null id are dropped, and other columns are ignored.
    No tie-breaking is needed because every link is retained. Empty input produces empty output.
    """
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    digest = struct(
        xxhash64("label", F.size("vector")).alias("space"),
        xxhash64("vector"),
        F.hash("vector"),
    )
    hashed_vectors = checkpoint_and_release_shuffle(
        vectors.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(struct("label", col("embedding").alias("vector"))).alias("row"))
        .select("vec_id", "row.*")
        .select("vec_id", "vector", when(is_valid, digest).alias("digest"))
    )
    points = checkpoint_and_release_shuffle(
        hashed_vectors.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumn("space", col("digest.space"))
    )
    links, recall = run_nn_descent(
        points.select("space", "node", "vector"),
        threshold,
        min_recall,
        leaf_size,
        part_size,
        seed,
    )

    edges = links.select(
        least("node", "other").alias("left"), greatest("node", "other").alias("right")
    )
    link_counts = (
        links.join(points.select(col("node").alias("other"), "copies"), "other")
        .groupBy("node")
        .agg(F.sum("copies").alias("linked"))
    )
    components_by_digest = checkpoint_and_release_shuffle(
        points.join(link_counts, "node", "left")
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            (coalesce("linked", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
    )
    return (
        hashed_vectors.join(components_by_digest, "digest", "left")
        .fillna({"n_links": 0})
        .select(
            "vec_id",
            "n_links",
            coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumns(
            {
                "kept": col("vec_id") == col("component_id"),
                "audited_recall": lit(recall),
            }
        )
    )


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.93, and mark one per group as kept.

    If `output_dir` is set, the result is also written to its `near_duplicate_vectors` subdirectory.
    """
    groups = deduplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    if output_dir:
        groups.write.mode("overwrite").parquet(f"{output_dir}/near_duplicate_vectors")
    return groups
