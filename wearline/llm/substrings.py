"""Deduplicate repeated passages in a corpus using prefix-partitioned suffix trees.

A passage of at least `min_words` words repeats if and only if the corpus's suffix tree has a matching
internal node at least that deep. The full tree is never materialized. As in ERa (Mansour et al. 2011),
prefixes are extended until their suffixes fit in memory, and each subtree is built independently:

1. Prune suffixes that are provably unique, which is most of them.
2. Count the remaining suffixes by prefix, and extend hot prefixes until none remain.
3. Sort the suffixes in each prefix group and find deep nodes from the longest common prefix (LCP) array.
4. Mark all but the earliest leaf of each deep node as repeats, and merge them into maximal repeats.

Words are split on ASCII whitespace and compared by 64-bit fingerprint, without normalization.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from wearline.llm.arrays import (
    SPACE,
    WordSpans,
    hash_spans,
    hash_windows,
    counts_to_offsets,
    concat_ranges,
    split_words,
    text_chunks,
    utf8_bytes,
)
from wearline.llm.distributed import checkpoint_and_release_shuffle

MIN_WORDS = 20
# Average suffix count per group, and the maximum per prefix. Each suffix uses about 200 bytes of task memory.
SUFFIXES_PER_GROUP = 100_000
# For smaller corpora, shrink the groups until there are about this many, to balance load across tasks.
EVEN_SHARES = 500
# Broadcast up to this many hot prefixes (8 bytes each); above that, use a shuffle join.
MAX_BROADCAST_PREFIXES = 1_000_000
LEAVES_SCHEMA = "doc_id long, start int, source_doc_id long, source_start int"
PHRASE_HASH_SENTINEL = np.iinfo(np.uint64).max


def _sliding_extremum(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum over forward sliding windows of `width` values, truncated at the array's end."""
    values, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step] = reducer(values[:-step], values[step:])
        covered += step
    return values


class _MinimizerWindows:
    """Sliding word windows over a batch of texts, each with its minimizer (anchor): its lowest-hash n-gram.

    Identical windows have the same minimizer, so a window is unique if its minimizer is selected nowhere else.
    Adjacent windows usually share a minimizer, so there are far fewer minimizers than suffixes.
    """

    def __init__(self, texts: pa.Array, min_words: int):
        data, text_offsets = utf8_bytes(texts)
        self.words = split_words(data, text_offsets)
        self.owner = self.words.owners()
        self.hashes = hash_spans(data, self.words.starts, self.words.ends)
        self.complete = (
            np.arange(len(self.owner)) + min_words <= self.words.offsets[self.owner + 1]
        )

        ngram_size = max(1, 2 * min_words // 5)
        self.choices = min_words - ngram_size + 1
        self.phrases = hash_windows(self.hashes, ngram_size)
        self.anchors = _sliding_extremum(np.minimum, self.phrases, self.choices)


def _word_indices(
    words: WordSpans, lists_per_text: pa.Array, positions: pa.Array
) -> np.ndarray:
    """Convert per-text word positions to indices into the flattened words of all texts."""
    return positions.to_numpy() + np.repeat(
        words.offsets[:-1], lists_per_text.value_lengths().fill_null(0).to_numpy()
    )


def _find_minimizers(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each position whose n-gram is the minimizer of at least one window."""
    for rows in (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
    ):
        windows = _MinimizerWindows(rows["text"], min_words)
        minimizers = np.where(windows.complete, windows.anchors, 0)
        positions = np.flatnonzero(
            windows.phrases
            == _sliding_extremum(np.maximum, minimizers[::-1], windows.choices)[::-1]
        )
        doc_indices = windows.owner[positions]
        yield pa.record_batch(
            {
                "anchor": windows.phrases[positions].view(np.int64),
                "doc_id": rows["doc_id"].to_numpy()[doc_indices],
                "place": (positions - windows.words.offsets[doc_indices]).astype(
                    np.int32
                ),
            }
        )


def _extract_candidate_spans(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield word fingerprints for each run of windows whose minimizers are not unique (not in `lone_places`)."""
    for rows in (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
    ):
        windows = _MinimizerWindows(rows["text"], min_words)
        unique_indices = _word_indices(
            windows.words, rows["lone_places"], rows["lone_places"].flatten()
        )
        unique_hashes = np.full_like(windows.phrases, PHRASE_HASH_SENTINEL)
        unique_hashes[unique_indices] = windows.phrases[unique_indices]
        is_candidate = windows.complete & (
            _sliding_extremum(np.minimum, unique_hashes, windows.choices)
            != windows.anchors
        )

        boundaries = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + min_words - 1
        doc_indices = windows.owner[starts]
        fingerprints = windows.hashes[concat_ranges(starts, lengths)].view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].to_numpy()[doc_indices],
                "start": (starts - windows.words.offsets[doc_indices]).astype(np.int32),
                "words": pa.ListArray.from_arrays(
                    counts_to_offsets(lengths).astype(np.int32), fingerprints
                ),
            }
        )


def _find_repeated_leaves(suffixes: pa.Table) -> pa.Table:
    """Build one group's subtrees and pair each repeated leaf of a deep node with that node's earliest leaf.

    A subtree is represented by its sorted leaves and each leaf's LCP length with the previous one.
    An internal node of depth d is a run of leaves with an LCP length of at least d.
    """
    paths = np.column_stack(
        [
            suffixes[name].to_numpy()
            for name in suffixes.column_names
            if name.startswith("edge")
        ]
    )
    doc_ids = suffixes["doc_id"].to_numpy()
    starts = suffixes["start"].to_numpy()
    position_order = np.lexsort((starts, doc_ids))
    sort_keys = paths.view(f"S{paths.strides[0]}").ravel()
    leaves = position_order[np.argsort(sort_keys[position_order], kind="stable")]

    paths = paths[leaves]
    lcp_lengths = np.concatenate(
        [[0], np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1)]
    )
    is_repeat = lcp_lengths == paths.shape[1]
    first_leaf = np.maximum.accumulate(np.where(is_repeat, 0, np.arange(len(leaves))))
    repeats = leaves[is_repeat]
    sources = leaves[first_leaf[is_repeat]]
    # Drop self-matches: two salt buckets of a node can share a group, each with a copy of the earliest leaf.
    is_distinct = (doc_ids[repeats] != doc_ids[sources]) | (
        starts[repeats] != starts[sources]
    )
    repeats = repeats[is_distinct]
    sources = sources[is_distinct]
    return pa.table(
        {
            "doc_id": doc_ids[repeats],
            "start": starts[repeats],
            "source_doc_id": doc_ids[sources],
            "source_start": starts[sources],
        }
    )


def _search_subtrees(
    spans: DataFrame, min_words: int, group_suffixes: int
) -> DataFrame:
    """Partition the spans' suffixes by prefix and return those whose first `min_words` words occur earlier."""
    # Branching is rare far from the root, so edge lengths grow geometrically, ending after 1, 3, 9, ... words.
    depths = [
        0,
        *(3**level for level in range(min_words.bit_length()) if 3**level < min_words),
        min_words,
    ]
    edges = {
        f"edge_{end}": xxhash64(
            *[
                get("words", col("offset") + word_index)
                for word_index in range(begin, end)
            ]
        )
        for begin, end in pairwise(depths)
    }
    edge_cols = list(edges)
    suffixes = (
        spans.withColumn("offset", explode(sequence(lit(0), size("words") - min_words)))
        .withColumns({**edges, "start": col("start") + col("offset")})
        .select(
            "doc_id",
            "start",
            *edge_cols,
            col(edge_cols[0]).alias("prefix"),
            lit(1).alias("level"),
        )
    )

    n_suffixes = spans.agg(F.sum(size("words") - min_words + 1)).first()[0] or 0
    max_per_prefix = min(group_suffixes, max(n_suffixes // EVEN_SHARES, EVEN_SHARES))
    for level, next_edge in enumerate([*edge_cols[1:], None], start=1):
        # A full-length prefix cannot be extended. It is a single deep node, so salt its leaves instead.
        first_leaf_agg = (
            []
            if next_edge
            else [F.min(struct("doc_id", "start", *edge_cols)).alias("first_leaf")]
        )
        hot_prefixes = checkpoint_and_release_shuffle(
            suffixes.filter(col("level") == level)
            .groupBy("prefix")
            .agg(ceil(count("*") / max_per_prefix).alias("parts"), *first_leaf_agg)
            .filter(col("parts") > 1)
        )
        split_counts = hot_prefixes.select("prefix", "parts")
        is_hot = col("parts").isNotNull()
        extension = (
            col(next_edge) if next_edge else pmod(xxhash64("doc_id", "start"), "parts")
        )
        suffixes = (
            suffixes.join(
                (
                    broadcast(split_counts)
                    if split_counts.count() <= MAX_BROADCAST_PREFIXES
                    else split_counts
                ),
                "prefix",
                "left",
            )
            .withColumn(
                "prefix",
                when(is_hot, xxhash64("prefix", extension)).otherwise(col("prefix")),
            )
            .withColumn("level", col("level") + is_hot.cast("int"))
            .drop("parts")
        )

    # Replicate each salted node's earliest leaf to every bucket, so all its repeats reference the same source.
    first_leaves = hot_prefixes.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    ).select("first_leaf.*", xxhash64("prefix", "part").alias("prefix"))
    return (
        suffixes.drop("level")
        .unionByName(first_leaves)
        .select(
            pmod("prefix", lit(n_suffixes // max_per_prefix + 1)).alias("group"),
            "doc_id",
            "start",
            *edge_cols,
        )
        .groupBy("group")
        .applyInArrow(_find_repeated_leaves, LEAVES_SCHEMA)
    )


def maximal_repeats(
    texts: DataFrame,
    min_words: int = MIN_WORDS,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Find the repeated passages in `texts`. `doc_id` must be unique and non-null.

    Each row is a span of `n_words` words at zero-based word offset `start` in `doc_id` that also occurs
    earlier at (`source_doc_id`, `source_start`). A span extends as long as its windows share that source.
    """
    if min_words < 2:
        raise ValueError("a repeated passage has at least two words")
    unique_minimizers = (
        texts.mapInArrow(
            partial(_find_minimizers, min_words=min_words),
            "anchor long, doc_id long, place int",
        )
        .groupBy("anchor")
        .agg(
            count("*").alias("uses"),
            F.min("doc_id").alias("doc_id"),
            F.min("place").alias("place"),
        )
        .filter(col("uses") == 1)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("place").alias("lone_places"))
    )
    candidate_spans = checkpoint_and_release_shuffle(
        texts.join(unique_minimizers, "doc_id", "left")
        .mapInArrow(
            partial(_extract_candidate_spans, min_words=min_words),
            "doc_id long, start int, words array<long>",
        )
        .withColumn(
            "digest",
            struct(xxhash64("words").alias("high"), F.hash("words").alias("low")),
        )
    )

    # Identical spans, such as duplicate documents, have the same suffixes, so search only the earliest.
    earliest_spans = checkpoint_and_release_shuffle(
        candidate_spans.groupBy("digest").agg(
            F.min(struct("doc_id", "start", "words")).alias("source")
        )
    )
    sources = earliest_spans.select("digest", "source.doc_id", "source.start").toDF(
        "digest", "source_doc_id", "source_start"
    )
    duplicate_spans = (
        candidate_spans.select(
            "digest", "doc_id", "start", size("words").alias("n_words")
        )
        .join(sources, "digest")
        .filter(
            (col("doc_id") != col("source_doc_id"))
            | (col("start") != col("source_start"))
        )
        .drop("digest")
    )

    # Consecutive leaves with consecutive sources follow a suffix link, so merge them into one repeat.
    alignment_keys = ["doc_id", "source_doc_id", "shift"]
    merged_repeats = (
        _search_subtrees(earliest_spans.select("source.*"), min_words, group_suffixes)
        .withColumn("shift", col("source_start") - col("start"))
        .repartition("doc_id")
        .withColumn(
            "chain",
            col("start")
            - row_number().over(Window.partitionBy(*alignment_keys).orderBy("start")),
        )
        .groupBy(*alignment_keys, "chain")
        .agg(
            F.min("start").alias("start"),
            (count("*") + min_words - 1).cast("int").alias("n_words"),
        )
        .select(
            "doc_id",
            "start",
            "n_words",
            "source_doc_id",
            (col("start") + col("shift")).alias("source_start"),
        )
    )
    return checkpoint_and_release_shuffle(merged_repeats.unionByName(duplicate_spans))


def _drop_repeated_words(
    batches: Iterator[pa.RecordBatch], keep_layout: bool
) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by `repeats`, along with their trailing whitespace."""
    for rows in (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
    ):
        data, text_offsets = utf8_bytes(rows["text"])
        words = split_words(data, text_offsets)
        spans = rows["repeats"].flatten()
        span_starts = _word_indices(words, rows["repeats"], spans.field("start"))
        span_ends = span_starts + spans.field("n_words").to_numpy()
        n_bins = len(words.starts) + 1
        is_removed = (
            np.cumsum(
                np.bincount(span_starts, minlength=n_bins)
                - np.bincount(span_ends, minlength=n_bins)
            )[:-1]
            > 0
        )

        # Keep the bytes from the start of each remaining word up to the next word, or through one separator.
        starts = words.starts[~is_removed]
        if keep_layout:
            stops = np.minimum(
                np.append(words.starts, len(data))[1:],
                text_offsets[words.owners() + 1] - 1,
            )[~is_removed]
            indent_ends = np.minimum(
                np.append(words.starts, len(data))[words.offsets[:-1]],
                text_offsets[1:] - 1,
            )
            boundaries = np.sort(
                np.concatenate([starts, stops, text_offsets[:-1], indent_ends])
            )
        else:
            data = data.copy()
            data[words.ends] = SPACE
            boundaries = np.column_stack([starts, words.ends[~is_removed] + 1]).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 1,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        cleaned_texts = [
            data[begin:end][keep_mask[begin:end]].tobytes()
            for begin, end in pairwise(text_offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "text": pa.array(
                    (
                        cleaned_texts
                        if keep_layout
                        else [text[:-1] for text in cleaned_texts]
                    ),
                    pa.binary(),
                    mask=rows["text"].is_null().to_numpy(zero_copy_only=False),
                ),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(counts_to_offsets(is_removed)[words.offsets]),
            }
        )


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    keep_layout: bool = True,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, original word count `n_words`, and `n_removed`.

    A word is removed if it is in a window of `min_words` words that also occurs in a document with a
    smaller id, or earlier in the same document. Windows are matched on the original text and may overlap.
    If `keep_layout` is false, the remaining words are joined with single spaces.

    Null texts stay null and, like empty texts, have zero words. Texts are never truncated.
    Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a null id cannot
    be ordered and are dropped. Other columns are ignored. Empty input gives an empty result.
    """
    texts = (
        docs.filter(col("doc_id").isNotNull())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("text").alias("text"))
    )
    repeats = (
        maximal_repeats(texts, min_words, group_suffixes)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "n_words")).alias("repeats"))
    )
    drop_repeats = partial(_drop_repeated_words, keep_layout=keep_layout)
    return (
        texts.join(repeats, "doc_id", "left")
        .mapInArrow(
            drop_repeats, "doc_id long, text binary, n_words long, n_removed long"
        )
        .withColumn("text", col("text").cast("string"))
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove repeated passages of 20 or more words and return each document's word counts and SHA-256 digest.

    If `output_dir` is set, also write the deduplicated texts to `deduplicated` under it.
    """
    cleaned = remove_repeats(
        spark.read.parquet(f"{data_dir}/documents.parquet"), keep_layout=False
    )
    if output_dir:
        cleaned.write.mode("overwrite").parquet(f"{output_dir}/deduplicated")
        cleaned = spark.read.parquet(f"{output_dir}/deduplicated")

    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
