"""Exact Jaccard self-join of word n-gram sets, implemented as a blocked sparse matrix product.

Given the document-by-n-gram incidence matrix A, `A @ A.T` holds the overlap of every pair. Nearly all
pairs fall below the threshold and can be pruned with bounds derived from the set sizes:

1. Drop rows with too many unique n-grams to reach the threshold, and deduplicate identical rows.
2. Sort columns by ascending frequency. Two rows can only match if their prefixes share a column
   (prefix filtering), which splits the matrix into independent diagonal blocks.
3. Find the core of each large block: rows so close to its centroid that they are guaranteed to match.
4. Split blocks into tiles of bounded size, and replicate each row to the tiles where it has a candidate.
5. Multiply each pair of tiles one band of columns at a time, pruning pairs that can no longer reach
   their required overlap. Tasks return link counts and a spanning forest, never the pairs themselves.

Exact duplicates and close variants take linear time. Only more distant variants are compared
with their whole group, and neither task size nor output row size grows with the group.
N-grams are compared by their 64-bit fingerprints.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from wearline.llm.arrays import (
    hash_spans,
    hash_windows,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
    split_words,
    text_chunks,
    utf8_bytes,
    rebatch_by_group,
)
from wearline.llm.distributed import (
    connected_components,
    checkpoint_and_release_shuffle,
    running_totals,
    local_connected_components,
)
from wearline.operators.skew import salted_join

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
# Maximum number of large blocks whose statistics (three numbers each) are broadcast.
MAX_BROADCAST_BLOCKS = 500_000
# A tile holds at most this many rows, and fewer if they have over `ROW_ENTRIES` entries on average.
TILE_ROWS = 1024
ROW_ENTRIES = 512
# Number of columns multiplied at a time.
BAND_COLUMNS = 1024


def _shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's sorted, distinct shingle fingerprints. Texts under `width` words form one shingle."""
    for docs in (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
    ):
        data, text_offsets = utf8_bytes(pc.ascii_lower(docs["text"]))
        words = split_words(data, text_offsets)
        n_words = np.diff(words.offsets)

        # Zero-pad each text so that short texts still fill one window.
        starts = words.offsets[:-1] + width * np.arange(len(docs))
        padded = np.zeros(len(words.starts) + width * len(docs), np.uint64)
        padded[concat_ranges(starts, n_words)] = hash_spans(
            data, words.starts, words.ends
        )
        counts = np.maximum(n_words - width + 1, n_words > 0)
        shingles = hash_windows(padded, width)[concat_ranges(starts, counts)].view(
            np.int64
        )

        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_idx = run_bounds(shingles, np.repeat(np.arange(len(docs)), counts))[
            :-1
        ]
        sets = pa.ListArray.from_arrays(
            np.searchsorted(distinct_idx, offsets).astype(np.int32),
            shingles[distinct_idx],
        )
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "size": sets.value_lengths(), "shingles": sets}
        )


def _max_missing_shingles(size: Column, percent: int) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    return floor(size.cast("long") * (100 - percent) / 100)


def _linked_pairs(
    entry_rows: np.ndarray,
    entry_columns: np.ndarray,
    sizes: np.ndarray,
    in_core: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct matches between the `left` and `right` rows of a sparse 0/1 matrix, excluding core-core pairs."""
    min_overlap = -(-percent * (sizes[left, None] + sizes[right]) // (100 + percent))
    overlap = np.zeros(min_overlap.shape, np.int32)
    remaining = np.bincount(entry_rows, minlength=len(sizes)).astype(np.int32)
    active = (left[:, None] < right) & (
        np.minimum(remaining[left, None], remaining[right]) >= min_overlap
    )
    active &= ~(in_core[left, None] & in_core[right])

    column_order = np.argsort(entry_columns)
    entry_rows = entry_rows[column_order]
    column_bounds = run_bounds(entry_columns[column_order])
    for band_start in range(0, len(column_bounds) - 1, BAND_COLUMNS):
        left_mask, right_mask = active.any(axis=1), active.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        overlap, min_overlap, active = (
            matrix[left_mask][:, right_mask]
            for matrix in (overlap, min_overlap, active)
        )
        if not active.size:
            break
        bounds = column_bounds[band_start : band_start + BAND_COLUMNS + 1]
        rows = entry_rows[bounds[0] : bounds[-1]]
        band = np.zeros((len(sizes), len(bounds) - 1), np.float32)
        band[rows, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))] = 1
        overlap += (band[left] @ band[right].T).astype(np.int32)
        remaining -= np.bincount(rows, minlength=len(sizes))
        active &= (
            overlap + np.minimum(remaining[left, None], remaining[right]) >= min_overlap
        )
    left_idx, right_idx = np.nonzero(active)
    return left[left_idx], right[right_idx]


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the linked document count and local component root of each row with a match in a tile pair."""
    for batch, bounds in rebatch_by_group(batches, "block", "low_tile", "high_tile"):
        set_ids = batch["set_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        sizes = batch["size"].to_numpy().astype(np.int64)
        in_core = batch["in_core"].to_numpy(zero_copy_only=False)
        in_low, in_high = (
            batch["tile"].to_numpy() == batch[side].to_numpy()
            for side in ("low_tile", "high_tile")
        )
        counts = batch["columns"].value_lengths().to_numpy()
        columns = batch["columns"].flatten().to_numpy()
        offsets = counts_to_offsets(counts)

        roots = set_ids.copy()
        n_links = np.zeros(len(batch), np.int64)
        for start, end in pairwise(bounds.tolist()):
            left, right = _linked_pairs(
                np.repeat(np.arange(end - start), counts[start:end]),
                columns[offsets[start] : offsets[end]],
                sizes[start:end],
                in_core[start:end],
                np.flatnonzero(in_low[start:end]),
                np.flatnonzero(in_high[start:end]),
                percent,
            )
            np.add.at(n_links, start + left, copies[start + right])
            np.add.at(n_links, start + right, copies[start + left])
            roots[start:end] = set_ids[
                start + local_connected_components(end - start, left, right)
            ]
        yield pa.record_batch(
            {"set_id": set_ids, "root": roots, "n_links": n_links}
        ).filter(n_links > 0)


def _link_cores(sets: DataFrame, percent: int, tile_rows: int) -> DataFrame:
    """Return the links within the core of each block larger than a tile, in the `_multiply_tiles` output schema.

    A block's centroid is the set of columns present in most of its rows. The intersection of two rows is at
    least the centroid minus their missing columns, and their union is at most the centroid plus their extra
    columns. All rows that deviate by at most half the threshold's tolerance therefore match each other.
    """
    large_blocks = checkpoint_and_release_shuffle(
        sets.groupBy("block")
        .agg(count("*").alias("rows"))
        .filter(col("rows") > tile_rows)
    )
    if not (n_large_blocks := large_blocks.count()):
        return sets.limit(0).select(
            "set_id", col("set_id").alias("root"), col("copies").alias("n_links")
        )

    def join_block_stats(members: DataFrame, block_stats: DataFrame) -> DataFrame:
        """Use a broadcast or salted join, since a plain join would shuffle a whole block into one task."""
        if n_large_blocks <= MAX_BROADCAST_BLOCKS:
            return members.join(broadcast(block_stats), "block")
        return salted_join(members, block_stats, ["block"], spread_by=["set_id"])

    entries = checkpoint_and_release_shuffle(
        join_block_stats(sets, large_blocks)
    ).withColumn("column", explode("columns"))
    centroids = checkpoint_and_release_shuffle(
        entries.groupBy("block", "rows", "column")
        .count()
        .filter(2 * col("count") > col("rows"))
        .select(
            "block",
            "column",
            count("*").over(Window.partitionBy("block")).alias("centre_size"),
        )
    )
    n_missing = col("centre_size") - col("count")
    n_extra = col("size") - col("count")
    cores = checkpoint_and_release_shuffle(
        entries.join(centroids, ["block", "column"])
        .groupBy("block", "set_id", "size", "copies", "centre_size")
        .count()
        .filter(
            2 * (100 * n_missing + percent * n_extra)
            <= (100 - percent) * col("centre_size")
        )
    )
    totals = checkpoint_and_release_shuffle(
        cores.groupBy("block").agg(
            F.min("set_id").alias("root"), F.sum("copies").alias("members")
        )
    )
    return join_block_stats(cores, totals).select(
        "set_id", "root", (col("members") - col("copies")).alias("n_links")
    )


def _link_sets(sets: DataFrame, percent: int, tile_rows: int) -> DataFrame:
    """Return `set_id`, `component_id` and `n_links` (linked document count) for each distinct set with a match."""
    entries = sets.select("set_id", explode("shingles").alias("column"))
    frequencies = checkpoint_and_release_shuffle(
        entries.groupBy("column").count().filter(col("count") > 1)
    )
    # Columns unique to one set never contribute to an overlap. They sort first, so they shorten the prefix.
    n_unique = col("size") - F.size("columns")
    matrix = checkpoint_and_release_shuffle(
        entries.join(frequencies, "column")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("count", "column")))["column"].alias(
                "columns"
            )
        )
        .join(sets.select("set_id", "size", "copies"), "set_id")
        .withColumn(
            "prefix_length",
            (_max_missing_shingles(col("size"), percent) + 1 - n_unique).cast("int"),
        )
        .filter(col("prefix_length") > 0)
    )
    prefix_column = explode(F.slice("columns", 1, col("prefix_length"))).alias("column")

    prefixes = matrix.select(col("set_id").alias("left"), prefix_column)
    min_set_ids = checkpoint_and_release_shuffle(
        prefixes.groupBy("column").agg(F.min("left").alias("right"))
    )
    blocks = connected_components(prefixes.join(min_set_ids, "column")).toDF(
        "set_id", "block"
    )
    blocked_sets = checkpoint_and_release_shuffle(matrix.join(blocks, "set_id"))
    core_links = _link_cores(blocked_sets, percent, tile_rows)

    sort_keys = ["in_core", "size", "set_id"]
    weight = greatest(F.size("columns"), lit(ROW_ENTRIES))
    weights = blocked_sets.join(core_links, "set_id", "left").select(
        "block",
        "set_id",
        "size",
        col("root").isNotNull().alias("in_core"),
        weight.alias("weight"),
    )
    tiles = running_totals(weights, "block", sort_keys, "weight").select(
        "set_id",
        "in_core",
        floor(col("total_before") / (tile_rows * ROW_ENTRIES)).alias("tile"),
    )
    tiled_sets = checkpoint_and_release_shuffle(blocked_sets.join(tiles, "set_id"))

    prefixes = tiled_sets.select(
        "set_id", "tile", "in_core", col("size").cast("long"), prefix_column
    )
    tiles_by_column = checkpoint_and_release_shuffle(
        prefixes.groupBy("column", col("tile").alias("other_tile")).agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            bool_and("in_core").alias("all_core"),
        )
    )
    candidate_tiles = (
        prefixes.join(tiles_by_column, "column")
        .filter(100 * col("largest") >= percent * col("size"))
        .filter(100 * col("size") >= percent * col("smallest"))
        .filter(~(col("in_core") & col("all_core")))
        .select("set_id", "other_tile")
        .distinct()
    )
    partition_keys = ["block", "low_tile", "high_tile"]
    forest = checkpoint_and_release_shuffle(
        tiled_sets.join(candidate_tiles, "set_id")
        .withColumns(
            {
                "low_tile": least("tile", "other_tile"),
                "high_tile": greatest("tile", "other_tile"),
            }
        )
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "tile", "set_id")
        .mapInArrow(
            partial(_multiply_tiles, percent=percent),
            "set_id long, root long, n_links long",
        )
        .union(core_links)
    )
    components = connected_components(
        forest.select(col("set_id").alias("left"), col("root").alias("right"))
    )
    link_counts = forest.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    return link_counts.join(components.withColumnRenamed("node", "set_id"), "set_id")


def jaccard_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` per document.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are linked if the Jaccard
    similarity of their `width`-word shingle sets is at least `percent` / 100.
    `component_id` is the smallest ID in the connected component; `n_links` counts direct links.

    A text under `width` words forms one shingle. Null or blank texts have no shingles or links. Texts
    are never truncated. Rows with the same ID are deduplicated, keeping the lexicographically greatest
    text. Rows with a null ID are dropped, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("the threshold is a percentage from 1 to 100")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    compute_shingles = partial(_shingle_sets, width=width)
    sets_schema = "doc_id long, size int, shingles array<long>"

    # Prefilter on n-grams with a negative fingerprint, a 50% sample that is enough to prove most rows
    # have no match. The remaining candidates are compared using all their n-grams.
    all_sets = texts.mapInArrow(compute_shingles, sets_schema)
    unique_shingle_counts = (
        all_sets.select("doc_id", explode("shingles").alias("column"))
        .filter(col("column") < 0)
        .groupBy("column")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    is_singleton = (col("rows") == 1) & (
        coalesce("own", lit(0)) > _max_missing_shingles(col("size"), percent)
    )
    flagged_docs = checkpoint_and_release_shuffle(
        all_sets.groupBy("doc_id")
        .agg(count("*").alias("rows"), F.max("size").alias("size"))
        .join(unique_shingle_counts, "doc_id", "left")
        .select("doc_id", "size", (is_singleton | (col("size") == 0)).alias("alone"))
    )

    candidates = checkpoint_and_release_shuffle(
        texts.join(flagged_docs.filter(~col("alone")), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .mapInArrow(compute_shingles, sets_schema)
        .withColumn(
            "digest",
            struct(xxhash64("shingles").alias("high"), F.hash("shingles").alias("low")),
        )
    )
    sets = checkpoint_and_release_shuffle(
        candidates.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
        )
    )
    linked_sets = checkpoint_and_release_shuffle(
        sets.select("digest", "set_id", "copies").join(
            _link_sets(sets, percent, tile_rows), "set_id", "left"
        )
    )
    return (
        candidates.select("doc_id", "size", "digest")
        .join(linked_sets, "digest", "left")
        .unionByName(flagged_docs.filter(col("alone")), allowMissingColumns=True)
        .select(
            "doc_id",
            col("size").cast("long").alias("n_shingles"),
            coalesce("component_id", "set_id", "doc_id").alias("component_id"),
            (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
        )
    )


def ngram_jaccard_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    If `output_dir` is set, also write the result to its `near_duplicates` subdirectory.
    """
    components = jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
    if output_dir:
        components.write.mode("overwrite").parquet(f"{output_dir}/near_duplicates")
    return components
