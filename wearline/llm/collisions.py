"""Approximate nearest neighbour search on embeddings by collision counting (query-aware LSH, Huang et al. 2015).

The index is a set of random projections, each stored as a sorted array. A vector *collides* with a query in
a projection if it falls in a window centred on the query's projected value. Vectors that reach the collision
threshold become candidates and are verified by exact cosine similarity. Window width is proportional to the
search radius. Virtual rehashing increases the radius, reusing the same arrays, until it contains k verified
vectors. At that point every closer vector has reached the threshold with high probability. Windows are
represented as bitmaps, so one operation counts collisions for 64 vectors.

Vectors are hash-partitioned by id into blocks of bounded size, so duplicate embeddings cause no skew.
Each task indexes one vector block, searches it for one query block, and emits only the top k matches per
query. Recall is measured against an exact search on a sample of the queries.
"""

import logging
import math
from functools import partial
from itertools import accumulate, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from wearline.functions.numeric import to_tensor
from wearline.llm.distributed import checkpoint_and_release_shuffle
from wearline.schema import SEED

log = logging.getLogger(__name__)

NUM_NEIGHBOURS = 5
# The full-table job uses rows whose id is a multiple of this value as queries.
QUERY_ID_STRIDE = 50

NUM_PROJECTIONS = 128
# Window half-width as a multiple of the radius. This value best separates near and far vectors by collision count.
BUCKET_HALF_WIDTH = 1.5
# Successive search radii, in units of the typical distance between two vectors in a block.
RADII = (0.125, 0.5, 0.7, 0.8, 0.9, 1.0, 2.0, math.inf)
# Number of bins per sorted projection. Windows are rounded outward to bin boundaries.
NUM_BINS = 128
# Allowed false negative rates for vectors exactly at the search radius. If the recall audit fails,
# the search is retried with the next value; the last value gives an exhaustive search.
MISS_RATES = (0.1, 0.001, 0.0)
MIN_RECALL = 0.95
AUDIT_QUERIES = 200

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 32_768
QUERIES_PER_BATCH = 128
# Cap the task count to limit scheduler overhead. Above the cap, each task processes several block pairs.
MAX_TASKS = 100_000
MATCHES_SCHEMA = "query_id long, vec_id long, score double, exact boolean"


def collision_threshold(
    miss_rate: float, num_projections: int = NUM_PROJECTIONS
) -> int:
    """Return the highest collision threshold that misses at most `miss_rate` of the vectors at the search radius."""
    p = math.erf(BUCKET_HALF_WIDTH / math.sqrt(2))
    pmf = (
        math.comb(num_projections, n) * p**n * (1 - p) ** (num_projections - n)
        for n in range(num_projections)
    )
    return sum(cdf <= miss_rate for cdf in accumulate(pmf)) if miss_rate else 0


def random_directions(
    size: int, seed: int, num_projections: int = NUM_PROJECTIONS
) -> np.ndarray:
    """Generate random projection directions as rows, scaled so that a projected unit vector has variance 1.

    As many rows as possible are orthogonal, which reduces the variance of the collision counts.
    """
    rng = np.random.default_rng(seed)
    basis_size = min(size, num_projections)
    bases = [
        np.linalg.qr(rng.normal(size=(size, basis_size))).Q.T
        for _ in range(math.ceil(num_projections / basis_size))
    ]
    return math.sqrt(size) * np.vstack(bases)[:num_projections]


def _extract_vectors_and_norms(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, vectors and L2 norms. Scaling by a power of two prevents overflow and preserves cosine similarity."""
    vectors = to_tensor(table["embedding"]).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return to_tensor(table["vec_id"]), vectors, np.sqrt((vectors * vectors).sum(axis=1))


def threshold_bitmaps(bitmaps: list[np.ndarray], threshold: int) -> np.ndarray:
    """Return the bits set in at least `threshold` bitmaps, counting with full adders from the least significant bit."""
    meets_threshold = ~np.zeros_like(bitmaps[0])
    while bitmaps:
        sum_bits, carries = bitmaps[0], []
        for left, right in zip_longest(bitmaps[1::2], bitmaps[2::2], fillvalue=0):
            half_sum = left ^ right
            carries.append(left & right | sum_bits & half_sum)
            sum_bits = sum_bits ^ half_sum
        meets_threshold = (
            meets_threshold & sum_bits if threshold & 1 else meets_threshold | sum_bits
        )
        bitmaps, threshold = carries, threshold >> 1
    return meets_threshold


class ProjectionIndex:
    """LSH index over one vector block, storing sorted projections and a prefix bitmap for each bin boundary."""

    def __init__(self, table: pa.Table, seed: int):
        self.ids, self.vectors, self.lengths = _extract_vectors_and_norms(table)
        self.directions = random_directions(self.vectors.shape[1], seed)
        projected = self.directions @ self.vectors.T / self.lengths
        self.radii = np.array(RADII) * max(
            math.sqrt(2 * projected.var(axis=1).mean()), 1e-6
        )

        order = projected.argsort(axis=1)
        self.values, self.run_length = np.take_along_axis(
            projected, order, axis=1
        ), math.ceil(len(self.ids) / NUM_BINS)
        bitmaps = np.zeros(
            (len(order), NUM_BINS + 1, math.ceil(len(self.ids) / 64)), np.int64
        )
        indices = (
            np.arange(len(order))[:, None],
            np.arange(len(self.ids)) // self.run_length + 1,
            order >> 6,
        )
        np.add.at(
            bitmaps.ravel(),
            np.ravel_multi_index(indices, bitmaps.shape).ravel(),
            (1 << (order & 63)).ravel(),
        )
        self.before_run = bitmaps.cumsum(axis=1, out=bitmaps)

    def best(
        self,
        candidates: np.ndarray,
        query_id: int,
        query: np.ndarray,
        length: float,
        k: int,
    ) -> tuple:
        """Return the top `k` candidates and their cosine similarities. Identical vectors get identical scores."""
        candidates = candidates[self.ids[candidates] != query_id]
        scores = (self.vectors[candidates] * query).sum(axis=1) / (
            self.lengths[candidates] * length
        )
        top_k = np.lexsort((self.ids[candidates], -scores))[:k]
        return candidates[top_k], scores[top_k]

    def exactly_best(
        self, query_id: int, query: np.ndarray, length: float, k: int
    ) -> tuple:
        """Return the exact top `k` and their cosine similarities by brute-force search over the block."""
        scores = self.vectors @ query / (self.lengths * length)
        cutoff_idx = max(len(scores) - k - 1, 0)
        candidates = np.flatnonzero(
            scores >= np.partition(scores, cutoff_idx)[cutoff_idx] - 1e-9
        )
        return self.best(candidates, query_id, query, length, k)

    def windows(self, centres: np.ndarray, half_widths: np.ndarray) -> list[np.ndarray]:
        """Return, for each projection and query, a bitmap of the vectors in the query's window."""
        bitmaps = []
        for values, prefix_bitmaps, centre in zip(
            self.values, self.before_run, centres.T
        ):
            start = values.searchsorted(centre - half_widths)
            end = values.searchsorted(centre + half_widths, "right")
            bitmaps.append(
                prefix_bitmaps[-(-end // self.run_length)]
                ^ prefix_bitmaps[start // self.run_length]
            )
        return bitmaps

    def search(
        self, queries: pa.Table, k: int, threshold: int
    ) -> tuple[list[tuple], int]:
        """Return each query's top `k` among vectors meeting the collision threshold, and the total number verified."""
        ids, vectors, norms = _extract_vectors_and_norms(queries)
        centres = vectors @ self.directions.T / norms[:, None]
        verified = np.zeros((len(ids), self.before_run.shape[2]), np.int64)
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(ids)

        # Cap each query's radius at the distance to its k-th match, since farther vectors cannot enter the top k.
        active = np.arange(len(ids))
        kth_distances = np.full(len(ids), np.inf)
        for radius in self.radii:
            half_widths = BUCKET_HALF_WIDTH * np.minimum(kth_distances[active], radius)
            unverified = (
                threshold_bitmaps(self.windows(centres[active], half_widths), threshold)
                & ~verified[active]
            )
            verified[active] |= unverified
            has_unverified = unverified.any(axis=1)
            for i, bitmap in zip(
                active[has_unverified],
                unverified[has_unverified].astype("<i8").view(np.uint8),
            ):
                new_candidates = np.flatnonzero(
                    np.unpackbits(bitmap, count=len(self.ids), bitorder="little").view(
                        bool
                    )
                )
                candidates = np.concatenate([top_k[i][0], new_candidates])
                _, scores = top_k[i] = self.best(
                    candidates, ids[i], vectors[i], norms[i], k
                )
                if len(scores) == k:
                    kth_distances[i] = math.sqrt(max(2 - 2 * scores[-1], 0))
            active = active[kth_distances[active] > radius]
            if not len(active):
                break
        return top_k, int(np.bitwise_count(verified.view(np.uint64)).sum())


def _search_block(
    queries: pa.Table, vectors: pa.Table, *, k: int, threshold: int, seed: int
) -> pa.Table:
    """Search one vector block for a block of queries. Audited queries also get brute-force matches, flagged `exact`."""
    results = []
    if queries.num_rows and vectors.num_rows:
        index = ProjectionIndex(vectors, seed)
        for batch_start in range(0, queries.num_rows, QUERIES_PER_BATCH):
            batch = queries.slice(batch_start, QUERIES_PER_BATCH)
            top_k, _ = index.search(batch, k, threshold)
            for query, (neighbours, scores), audited in zip(
                zip(*_extract_vectors_and_norms(batch)),
                top_k,
                batch["audited"].to_pylist(),
            ):
                results.append((query[0], index.ids[neighbours], scores, False))
                if audited:
                    neighbours, scores = index.exactly_best(*query, k)
                    results.append((query[0], index.ids[neighbours], scores, True))

    query_ids, vec_ids, scores, exact = zip(
        *results, (0, np.empty(0, np.int64), np.empty(0), False)
    )
    counts = list(map(len, vec_ids))
    columns = [
        np.repeat(query_ids, counts),
        np.concatenate(vec_ids),
        np.concatenate(scores),
        np.repeat(exact, counts),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "exact"])


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with a non-null id, deduplicate by id, and add the dimension as `size`."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        df.filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding"))
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    min_recall: float = MIN_RECALL,
    audit_sample_size: int = AUDIT_QUERIES,
    seed: int = SEED,
) -> DataFrame:
    """Return each query's approximate top `k` by cosine similarity, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Any dimension is supported. A query is compared only with
    vectors of the same dimension, excluding its own id, and gets `k` matches, or all if fewer exist.
    Scores are exact, and ties are broken by smallest id. About `audit_sample_size` queries are also searched
    by brute force. `audited_recall` is the recall on that sample, which is at least `min_recall`.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Duplicate ids are resolved by keeping the maximum embedding. Other columns are ignored. The result
    is empty if either input is empty.
    """
    if min(k, audit_sample_size) < 1:
        raise ValueError("k and audit_queries must be at least 1")
    queries = checkpoint_and_release_shuffle(_select_valid_vectors(queries))
    vectors = checkpoint_and_release_shuffle(_select_valid_vectors(vectors))
    n_query_blocks = queries.count() // QUERIES_PER_BLOCK + 1
    n_vector_blocks = vectors.count() // VECTORS_PER_BLOCK + 1

    sample_hash = xxhash64("vec_id", lit(seed))
    audit_cutoff = (
        queries.select(sample_hash.alias("draw"))
        .orderBy("draw")
        .limit(audit_sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    query_df = queries.withColumns(
        {
            "audited": sample_hash <= lit(audit_cutoff),
            "query_block": pmod(xxhash64("vec_id"), n_query_blocks).cast("int"),
            "vector_block": explode(sequence(lit(0), lit(n_vector_blocks - 1))),
        }
    )
    vector_df = vectors.withColumns(
        {
            "vector_block": pmod(xxhash64("vec_id"), n_vector_blocks).cast("int"),
            "query_block": explode(sequence(lit(0), lit(n_query_blocks - 1))),
        }
    )

    group_keys = ["size", "query_block", "vector_block"]
    # Block pairs are small but CPU-heavy, so set the partition count explicitly to stop AQE coalescing them by size.
    n_tasks = min(2 * n_query_blocks * n_vector_blocks, MAX_TASKS)
    query_df, vector_df = (
        df.repartition(n_tasks, *group_keys) for df in (query_df, vector_df)
    )
    rank_window = Window.partitionBy("query_id", "exact").orderBy(
        desc("score"), "vec_id"
    )
    for miss_rate in MISS_RATES:
        search = partial(
            _search_block, k=k, threshold=collision_threshold(miss_rate), seed=seed
        )
        matches = checkpoint_and_release_shuffle(
            query_df.groupBy(*group_keys)
            .cogroup(vector_df.groupBy(*group_keys))
            .applyInArrow(search, MATCHES_SCHEMA)
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
        )
        approx_df, exact_df = (
            matches.filter(col("exact") == exact) for exact in (False, True)
        )
        hits = exact_df.join(
            approx_df.select("query_id", "vec_id", lit(1).alias("hit")),
            ["query_id", "vec_id"],
            "left",
        )
        n_hits, n_exact = hits.agg(count("hit"), count("*")).first()
        log.info(
            "The search found %d of the audit's %d true neighbours", n_hits, n_exact
        )
        if n_hits >= min_recall * n_exact:
            break
    recall = lit(n_hits / n_exact if n_exact else None).cast("double")
    return approx_df.select(
        "query_id", "rank", "vec_id", "score", recall.alias("audited_recall")
    )


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_NEIGHBOURS,
    every: int = QUERY_ID_STRIDE,
) -> DataFrame:
    """Run nearest neighbour search over all embeddings, using those whose id is a multiple of `every` as queries.

    If `output_dir` is set, also write the result to its `neighbours` subdirectory.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    neighbours = nearest_neighbours(
        vectors.filter(col("vec_id") % every == 0), vectors, k
    )
    if output_dir:
        neighbours.write.mode("overwrite").parquet(f"{output_dir}/neighbours")
    return neighbours
