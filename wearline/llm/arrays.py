"""Vectorized executor-side helpers shared by several jobs: splitting, case folding and hashing batches of text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of about this size to keep intermediate arrays small.
CHUNK_BYTES = 1 << 19
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
SPACE = ord(" ")


class WordSpans(NamedTuple):
    """Word spans for a batch of texts: each word's start and end offsets, and each text's first word index."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_chunks(texts: pa.Array, chunk_bytes: int | None = None) -> Iterator[slice]:
    """Split a column into slices of about `chunk_bytes` (default `CHUNK_BYTES`), keeping each text intact."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    bounds = run_bounds(
        (np.cumsum(sizes) - sizes) // (chunk_bytes or CHUNK_BYTES)
    ).tolist()
    return map(slice, bounds, bounds[1:])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts, each followed by a space, and their offsets. Nulls are treated as empty."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases alphanumerics and maps everything else to a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    characters = table.copy().view("U1")
    for code in np.flatnonzero(np.strings.isupper(characters)):
        table[code] = ord(chr(code).lower()[0])
    table[~np.strings.isalnum(characters)] = SPACE
    return table


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `utf8_bytes`, but return code points instead of bytes. The texts must be valid UTF-8."""
    data, _ = utf8_bytes(texts)
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), np.uint32
    ), counts_to_offsets(lengths)


def split_words(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Split the output of `utf8_bytes` or `code_points` into word spans on ASCII whitespace."""
    in_word = (data != SPACE) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(starts, ends, np.searchsorted(starts, text_offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    hashes = (
        mix64(uint64_view[starts] & masks[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )

    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        spans = np.repeat(long_spans, counts)
        block_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        blocks = mix64(
            uint64_view[starts[spans] + block_offsets]
            & masks[np.minimum(lengths[spans] - block_offsets, 8)]
        )
        blocks = mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(blocks, counts_to_offsets(counts)[:-1])
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position. Windows past the end are zero-padded."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift + len(hashes)]
    return mix64(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group spans two batches, yielding each batch with its group boundaries.

    For many small groups this is far cheaper than a grouped map, which sends each one separately.
    The input must be sorted by non-null numeric keys, and the caller must ensure that each group fits in memory.
    """

    def concat_with_bounds(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(parts)
        return rows, run_bounds(*(rows[key].to_numpy() for key in keys))

    pending = []
    for batch in batches:
        rows, bounds = concat_with_bounds([*pending, batch])
        if len(bounds) > 2:
            yield rows[: bounds[-2]], bounds[:-1]
        pending = [rows[bounds[-2] :]] if len(rows) else []
    if pending:
        yield concat_with_bounds(pending)
