"""Detect documents that contain exact or near-exact benchmark text, using q-gram filtering.

A passage may start at any character of a benchmark item. By the q-gram lemma, a copy of an n-character
passage with k edits shares at least n + 1 - q(k + 1) of its q-grams, all within k + 1 adjacent
diagonals of the alignment matrix. As in SWIFT (Rasmussen et al. 2006), shared q-grams are counted in a sliding
window along overlapping diagonal bands, and only start positions that meet this bound are aligned. There are
no false negatives or false positives with respect to the edit budget.

Texts are normalized by lowercasing and collapsing each run of punctuation and whitespace to one space. The
benchmark is broadcast in blocks, so the corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wearline.llm.arrays import (
    SPACE,
    code_points,
    case_folding_table,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
    text_chunks,
)

# Approximate benchmark characters per block (an index of about 35 MB). Larger benchmarks use more blocks.
INDEX_CHARS = 1_000_000
# Limits on the indexes a task caches across batches and on the total size of the broadcast benchmark text.
MAX_CACHED_INDEXES = 4
MAX_BENCHMARK_BYTES = 256 << 20
# Batch sizes for counting q-gram hits and for aligning bands.
HITS_AT_ONCE = 1 << 20
BANDS_PER_BATCH = 1 << 11
# Bands that pass the q-gram filter are rechecked with this shorter q, in tiles of this many item characters.
SHORT_Q = 4
TILE_CHARS = 32
LEAK_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("edits", pa.int64()),
    ]
)
FINDINGS_SCHEMA = "struct<leaks: array<struct<item_id: long, start: long, end: long, edits: long>>, short: array<long>>"


@dataclass(frozen=True)
class MatchRules:
    """Matching thresholds. A leak is a benchmark passage found with at most `error_percent` edits per 100 characters.

    A passage is any substring of an item with at least `passage_chars` characters, up to the whole item.
    A shorter item is treated as a single passage. Items under `min_chars`, such as "Yes", are too short to
    indicate a leak. They are only matched exactly on word boundaries and are reported separately.
    """

    passage_chars: int = 50
    min_chars: int = 24
    error_percent: int = 10
    q: int = 7

    def __post_init__(self):
        if (
            self.shared_qgrams(
                np.arange(self.min_chars, self.longest + 1), self.q
            ).min()
            < 1
        ):
            raise ValueError(
                "so many edits could destroy every q-gram; lower q or error_percent"
            )

    @property
    def longest(self) -> int:
        """Maximum passage length to align. If a longer passage is within the edit budget, so is one of its halves."""
        return 2 * self.passage_chars - 1

    def edit_budget(self, length):
        return length * self.error_percent // 100

    def shared_qgrams(self, length, q: int):
        return length + 1 - q * (self.edit_budget(length) + 1)


def _normalize(
    texts: pa.Array, folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated normalized code points, each text's offset into them, and their original positions."""
    codes, offsets = code_points(texts)
    letters = folding_table.take(codes)
    keep_mask = letters != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    raw_positions = np.flatnonzero(keep_mask)
    return (
        letters.take(raw_positions),
        np.searchsorted(raw_positions, offsets),
        raw_positions,
    )


def _decode_words(letters: np.ndarray) -> list[str]:
    return letters.astype("<u4").tobytes().decode("utf-32-le").split()


def _hash_qgrams(letters: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Hash each q-gram to `bits` bits by prefix doubling. Collisions only inflate counts, so no match is missed."""
    hashes, prefix_length = letters, 1
    while prefix_length < q:
        step = min(prefix_length, q - prefix_length)
        hashes = (
            hashes[:-step] * np.uint32(pow(0x9E3779B1, prefix_length, 1 << 32))
            + hashes[step:]
        )
        prefix_length += step
    return (hashes * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)


class PassageIndex:
    """Inverted index from q-grams to their positions in a block of normalized benchmark items."""

    def __init__(self, item_ids: list[int | None], texts: pa.Array, rules: MatchRules):
        self.rules = rules
        self.item_ids = pa.array(item_ids, pa.int64())
        self.letters, self.offsets, _ = _normalize(texts, case_folding_table())
        starts = self.offsets[:-1] + (self.letters[self.offsets[:-1]] == SPACE)
        lengths = self.offsets[1:] - 1 - starts
        # Items too short to form a passage, keyed by first word and then by full word sequence.
        self.short = defaultdict(lambda: defaultdict(list))
        for item_idx in np.flatnonzero(
            (lengths > 0) & (lengths < rules.min_chars)
        ).tolist():
            words = _decode_words(
                self.letters[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            )
            self.short[words[0]][tuple(words)].append(item_idx)
        starts = starts[lengths >= rules.min_chars]
        lengths = lengths[lengths >= rules.min_chars]

        # Per start position: the minimum and maximum passage length, and the minimum q-grams a match must share.
        positions = concat_ranges(starts, lengths)
        self.shortest, self.longest, self.needs = np.zeros(
            (3, len(self.letters)), np.int16
        )
        self.shortest[positions] = np.repeat(
            np.minimum(lengths, rules.passage_chars), lengths
        )
        self.longest[positions] = np.minimum(
            np.repeat(starts + lengths, lengths) - positions, rules.longest
        )
        min_shared = rules.shared_qgrams(np.arange(rules.longest + 1), rules.q)
        self.needs[positions] = np.minimum.accumulate(min_shared[::-1])[::-1][
            self.shortest[positions]
        ]

        positions = np.flatnonzero(self.longest >= rules.q)
        self.bits = min(len(positions).bit_length() + 5, 22)
        keys = _hash_qgrams(self.letters, rules.q, self.bits)[positions]
        self.places = positions[np.argsort(keys)].astype(np.int32)
        self.key_bounds = counts_to_offsets(
            np.bincount(keys, minlength=1 << self.bits)
        ).astype(np.int32)
        self.has_key = np.diff(self.key_bounds) > 0

        # Stride between bands, in diagonals. Bands are twice this wide, so every alignment fits inside one.
        self.band_step = rules.edit_budget(rules.longest) + 1

    def promising_tiles(
        self, letters: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate tiles, where a q-gram hit is followed by enough hits in its band to meet the q-gram bound.

        Each row is (text index, tile start position in the items, lowest diagonal of the band).
        """
        keys = _hash_qgrams(letters, self.rules.q, self.bits)
        text_positions = np.flatnonzero(self.has_key.take(keys))
        posting_starts = self.key_bounds.take(keys[text_positions])
        n_hits = self.key_bounds.take(keys[text_positions] + 1) - posting_starts

        # Separate texts by one band width and shift them past the items, so that at any item position
        # a band maps to a single text and its index is positive.
        width = 2 * self.band_step
        max_length = self.rules.longest
        shifts = len(self.letters) + width * np.arange(1, len(offsets))
        shifted_positions = text_positions + np.repeat(
            shifts, np.diff(np.searchsorted(text_positions, offsets))
        )
        for start, end in pairwise(run_bounds(np.cumsum(n_hits) // HITS_AT_ONCE)):
            batch = slice(
                start,
                np.searchsorted(
                    shifted_positions, shifted_positions[end - 1] + max_length + width
                ),
            )
            item_positions = self.places.take(
                concat_ranges(posting_starts[batch], n_hits[batch])
            )
            upper_band_hits = (
                np.repeat(shifted_positions[batch], n_hits[batch]) - item_positions
            ) // self.band_step << 32 | item_positions
            hits = np.sort(
                np.concatenate([upper_band_hits, upper_band_hits - (1 << 32)])
            )
            last_required_idx = np.arange(len(hits)) + (
                self.needs.take(hits & 0xFFFFFFFF) - 1
            )
            hits = hits[
                (last_required_idx < len(hits))
                & (hits.take(last_required_idx, mode="clip") - hits <= max_length)
            ]

            min_diagonals = (hits >> 32) * self.band_step
            item_positions = hits & 0xFFFFFFFF
            text_idx = (
                np.searchsorted(
                    offsets[:-1] + shifts, min_diagonals + item_positions + width
                )
                - 1
            )
            tiles = np.column_stack(
                [
                    text_idx,
                    item_positions - item_positions % TILE_CHARS,
                    min_diagonals - shifts[text_idx],
                ]
            )
            tiles = tiles[run_bounds(*tiles.T)[:-1]]
            for batch_start in range(0, len(tiles), BANDS_PER_BATCH):
                yield tiles[batch_start : batch_start + BANDS_PER_BATCH]

    def promising_starts(
        self, letters: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield alignment candidates as rows of (text index, start position in the items, lowest diagonal).

        A single long word can pass the first q-gram filter. The lemma also holds for shorter q-grams and
        requires many more of them, so they are counted from every start whose passage can overlap a tile.
        """
        width = 2 * self.band_step
        max_length = self.rules.longest
        q = min(SHORT_Q, self.rules.q)
        n_starts = max_length + TILE_CHARS
        n_rows = 2 * max_length + TILE_CHARS
        padding = n_rows + width
        text_windows = sliding_window_view(np.pad(letters, padding), n_rows + width)
        item_windows = sliding_window_view(np.pad(self.letters, padding), n_rows)
        # A truncated passage still matches while its edit budget is unchanged, so only a few lengths need checking.
        budget_steps = (
            np.flatnonzero(np.diff(self.rules.edit_budget(np.arange(max_length + 1))))
            + 1
        )
        lengths = np.union1d(
            self.shortest[self.shortest > 0],
            budget_steps[budget_steps > self.rules.passage_chars],
        ).tolist()

        for tiles in self.promising_tiles(letters, offsets):
            text_idx, window_starts, min_diagonals = (tiles - [0, max_length, 0]).T
            patterns = item_windows[window_starts + padding]
            regions = text_windows[window_starts + min_diagonals + padding]
            is_shared = np.zeros((len(tiles), n_rows - q + 1), bool)
            for diagonal in range(width):
                is_match = patterns == regions[:, diagonal : diagonal + n_rows]
                for _ in range(q - 1):
                    is_match = is_match[:, :-1] & is_match[:, 1:]
                is_shared |= is_match

            dense_idx = np.flatnonzero(
                is_shared.sum(axis=1)
                >= self.rules.shared_qgrams(np.array(lengths), q).min()
            )
            prefix_sums = np.pad(is_shared[dense_idx].cumsum(axis=1), [(0, 0), (1, 0)])
            starts = window_starts[dense_idx, None] + np.arange(n_starts)
            min_lengths = self.shortest.take(starts, mode="clip")
            max_lengths = self.longest.take(starts, mode="clip")
            meets_bound = np.zeros(starts.shape, bool)
            for length in lengths:
                counts = (
                    prefix_sums[:, length - q + 1 :][:, :n_starts]
                    - prefix_sums[:, :n_starts]
                )
                meets_bound |= (
                    (counts >= self.rules.shared_qgrams(length, q))
                    & (min_lengths <= length)
                    & (length <= max_lengths)
                )
            rows, columns = np.nonzero(meets_bound & (starts >= 0))
            candidates = np.column_stack(
                [
                    text_idx[dense_idx[rows]],
                    starts[rows, columns],
                    min_diagonals[dense_idx[rows]],
                ]
            )
            candidates = candidates[np.lexsort(candidates.T)]
            candidates = candidates[run_bounds(*candidates.T)[:-1]]
            for batch_start in range(0, len(candidates), BANDS_PER_BATCH):
                yield candidates[batch_start : batch_start + BANDS_PER_BATCH]

    def align(
        self, letters: np.ndarray, offsets: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Find the best match within the edit budget for each candidate start, using banded edit distance.

        Each result row is (text index, item index, edits, start in the text, end in the text). The computation is
        vectorized across bands, with one passage character per iteration and one cost cell per band diagonal.
        """
        text_idx, starts, min_diagonals = bands.T
        min_lengths = self.shortest[starts]
        max_lengths = self.longest[starts]
        width = 2 * self.band_step
        columns = starts + min_diagonals + np.arange(max_lengths.max() + width)[:, None]
        in_bounds = (columns >= offsets[text_idx]) & (columns < offsets[text_idx + 1])
        region = np.where(in_bounds, letters.take(columns, mode="clip"), 0)
        patterns = self.letters.take(
            starts + np.arange(max_lengths.max())[:, None], mode="clip"
        )

        costs, best_costs = np.zeros((2, width, len(bands)), np.int16)
        edits = np.full(len(bands), self.band_step)
        lengths = np.zeros(len(bands), np.int64)
        for length, characters in enumerate(patterns, 1):
            prev_costs = costs
            costs = costs + (region[length - 1 : length - 1 + width] != characters)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            # Propagate the cost of consecutive insertions, doubling the gap on each pass.
            for gap in (1 << power for power in range(self.band_step.bit_length())):
                np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
            min_costs = costs.min(axis=0)
            max_edits = np.minimum(edits, self.rules.edit_budget(length))
            is_better = (
                (min_costs <= max_edits)
                & (min_lengths <= length)
                & (length <= max_lengths)
            )
            edits[is_better], lengths[is_better] = min_costs[is_better], length
            np.copyto(best_costs, costs, where=is_better)

        item_idx = np.searchsorted(self.offsets, starts, side="right") - 1
        ends = starts + min_diagonals + lengths + best_costs.argmin(axis=0)
        return np.column_stack([text_idx, item_idx, edits, ends - lengths, ends])[
            lengths > 0
        ]

    def leaks(self, texts: pa.Array, folding_table: np.ndarray) -> pa.Array:
        """Return, for each text, the best-matching passage of every benchmark item found in it."""
        letters, offsets, raw_positions = _normalize(texts, folding_table)
        matches = np.empty((0, 5), np.int64)
        for bands in self.promising_starts(letters, offsets):
            matches = np.concatenate([matches, self.align(letters, offsets, bands)])
            text_idx, item_idx, edits, starts, ends = matches.T
            matches = matches[
                np.lexsort((starts, starts - ends, edits, item_idx, text_idx))
            ]
            matches = matches[run_bounds(matches[:, 0], matches[:, 1])[:-1]]

        text_idx, item_idx, edits, starts, ends = matches.T
        first = offsets[text_idx]
        last = offsets[text_idx + 1] - 1
        starts, ends = (
            raw_positions[np.clip(pos, first, last)] - raw_positions[first]
            for pos in (starts, ends)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(offsets))).astype(np.int32),
            pa.StructArray.from_arrays(
                [self.item_ids.take(item_idx), starts, ends, edits], type=LEAK_TYPE
            ),
        )

    def short_items(self, texts: pa.Array, folding_table: np.ndarray) -> pa.Array:
        """Return, for each text, the ids of the short items that appear in it as an exact word sequence."""
        matches = [[] for _ in range(len(texts))]
        if self.short:
            letters, offsets, _ = _normalize(texts, folding_table)
            lengths = {len(words) for items in self.short.values() for words in items}
            for text_idx, words in enumerate(
                map(_decode_words, np.split(letters, offsets[1:-1]))
            ):
                starts = [pos for pos, word in enumerate(words) if word in self.short]
                ngrams = {
                    tuple(words[start : start + length])
                    for start in starts
                    for length in lengths
                }
                matches[text_idx] = [
                    item_idx
                    for ngram in ngrams
                    for item_idx in self.short[ngram[0]].get(ngram, [])
                ]
        matches = pa.array(matches, pa.list_(pa.int64()))
        return pa.ListArray.from_arrays(
            matches.offsets, self.item_ids.take(matches.values)
        )


def benchmark_findings(
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    index_chars: int = INDEX_CHARS,
) -> tuple[Column, Column]:
    """Build two column expressions that match a row's `text` against `benchmark` (`item_id`, `text`).

    The first is a sorted array of leaks, one per item: `item_id`, the `edits` of its best-matching passage, and
    the match's `start` and `end` in code points, accurate to within the edit count. Ties are broken by longest
    match (up to `rules.longest` characters), then by earliest. The second is a sorted array of short item ids.

    Texts are never truncated. Null or empty texts and items with no alphanumeric characters produce no
    matches. Benchmark items are deduplicated, and null item ids are reported as null. If the benchmark
    is empty, all arrays are empty.
    """
    items = (
        benchmark.filter(F.length("text") > 0)
        .select(col("item_id").cast("long"), make_valid_utf8("text").alias("text"))
        .distinct()
    )
    n_chars, n_bytes = items.agg(
        F.sum(F.length("text")), F.sum(octet_length("text"))
    ).first()
    if not n_chars:
        empty_findings = array().cast(f"array<{FINDINGS_SCHEMA}>")
        return flatten(empty_findings["leaks"]), flatten(empty_findings["short"])
    if n_bytes > MAX_BENCHMARK_BYTES:
        raise ValueError(
            f"the benchmark has over {MAX_BENCHMARK_BYTES} bytes of text; check it part by part"
        )

    n_blocks = -(-n_chars // index_chars)
    block_key = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    # Coalesce because fetching each partition costs a job and megabytes of driver memory, even if it is empty.
    grouped_items = (
        items.groupBy(block_key)
        .agg(collect_list(struct("item_id", "text")).alias("items"))
        .coalesce(n_blocks)
    )
    sc = benchmark.sparkSession.sparkContext
    blocks = [
        sc.broadcast(tuple(row))
        for row in grouped_items.select("items.item_id", "items.text").toLocalIterator()
    ]

    @arrow_udf(f"array<{FINDINGS_SCHEMA}>")
    def search_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=MAX_CACHED_INDEXES)
        def get_index(block_idx: int) -> PassageIndex:
            item_ids, item_texts = blocks[block_idx].value
            return PassageIndex(item_ids, pa.array(item_texts), rules)

        def search(index: PassageIndex, chunk: pa.Array) -> pa.Array:
            fields = [
                index.leaks(chunk, folding_table),
                index.short_items(chunk, folding_table),
            ]
            return pa.StructArray.from_arrays(fields, ["leaks", "short"])

        folding_table = case_folding_table()
        for texts in batches:
            chunks = [texts[chunk] for chunk in text_chunks(texts)]
            results = pa.concat_arrays(
                [
                    search(get_index(n), chunk)
                    for n in range(len(blocks))
                    for chunk in chunks
                ]
            )
            text_order = (
                np.arange(len(results)).reshape(len(blocks), len(texts)).T.ravel()
            )
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(blocks)
            yield pa.ListArray.from_arrays(offsets, results.take(text_order))

    findings = search_blocks(make_valid_utf8("text"))
    return sort_array(flatten(findings["leaks"])), sort_array(
        flatten(findings["short"])
    )


def leaked_items(
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    index_chars: int = INDEX_CHARS,
) -> Column:
    """Return only the leaks column from `benchmark_findings`."""
    return benchmark_findings(benchmark, rules, index_chars)[0]


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows of `docs` that contain a benchmark leak, keeping all columns. Rows are evaluated independently."""
    return docs.filter(size(leaked_items(benchmark, rules)) == 0)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a per-document report with a `contaminated` flag, the number of leaked items and their positions.

    `short_items` lists matched items that are too short to indicate a leak.
    If `output_dir` is set, also write the result to its `contamination` subdirectory.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks, short_items = benchmark_findings(benchmark)
    report = docs.select(
        "doc_id", leaks.alias("leaks"), short_items.alias("short_items")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        "leaks",
        "short_items",
    )
    if output_dir:
        report.write.mode("overwrite").parquet(f"{output_dir}/contamination")
        report = spark.read.parquet(f"{output_dir}/contamination")
    return report
