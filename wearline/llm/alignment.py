"""Align the outputs of two tokenizers on the same texts, for cross-tokenizer distillation.

Tokenizer A is a byte-level BPE, and B a SentencePiece BPE with byte fallback. Two tokens whose byte
spans overlap are *linked*, and a connected component of links is a *group*: the shortest span that
starts and ends on a token boundary in both. Groups are found by pointer jumping. Every token points to
the rightmost token that it overlaps, and doubling all pointers at once resolves each token to the last
one of its group in a logarithmic number of steps.

Texts are tokenized once, map-side. Only the counts per token id pair are shuffled.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    shiftright,
    try_validate_utf8,
    when,
)

from wearline.llm.arrays import (
    SPACE,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
    text_chunks,
)
from wearline.llm.chat import SPLIT_PATTERN
from wearline.llm.distributed import checkpoint_and_release_shuffle
from wearline.operators.skew import salted_join
from wearline.sources.storage import new_scratch_dir

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
MAX_TOKENIZER_BYTES = 64 << 20
# Words are deduplicated per SHARED_BYTES of text, and texts are aligned in chunks of ALIGNED_BYTES.
SHARED_BYTES, ALIGNED_BYTES = 16 << 20, 128 << 10
WORDS_PER_CALL = 256
# Plain words can be concatenated and tokenized as one string. They have no trailing whitespace and contain only
# characters that are classified the same way in every Unicode version.
PLAIN_CHARACTERS = r"!-~\x{A1}-\x{36F}\x{391}-\x{3C9}\x{400}-\x{4FF}"
PLAIN_WORD = rf"^[ \n{PLAIN_CHARACTERS}]{{1,100}}[{PLAIN_CHARACTERS}]$"
# Broadcast threshold for the token id pair counts, in rows of three values each.
MAX_BROADCAST_PAIRS = 2_000_000

# SentencePiece's notation for a space and for a byte-fallback token.
PIECE_SPACE = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Lookup table: whether a byte can be the last byte of a UTF-8 whitespace character.
IS_WHITESPACE_END_BYTE = np.isin(
    range(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)

ALIGNMENT_SCHEMA = (
    "ids_a array<int>, ids_b array<int>, groups_a array<int>, groups_b array<int>, "
    "links_a array<int>, links_b array<int>"
)
SUMMARY_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"
# A text has hundreds of id pairs. Packing them lets Spark and Parquet handle them as a single binary value.
PAIR_TYPE = np.dtype([("pair", "<i8"), ("links", "<i4")])
UNPACK_CHUNK_BYTES = 4 << 20


class TokenizerFiles(NamedTuple):
    """Raw contents of a byte-level BPE `tokenizers` file and a SentencePiece model."""

    byte_level: bytes
    pieces: bytes


def load_tokenizers(
    byte_level_path: str | None = None, pieces_path: str | None = None
) -> TokenizerFiles:
    """Read both tokenizer files, by default from `TOKENIZER_DIR`. They are broadcast, so executors need no copy."""
    files = TokenizerFiles(
        Path(
            byte_level_path or Path(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)
        ).read_bytes(),
        Path(
            pieces_path or Path(os.environ["TOKENIZER_DIR"], PIECES_FILE)
        ).read_bytes(),
    )
    if sum(map(len, files)) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"the tokenizers are too large to broadcast: over {MAX_TOKENIZER_BYTES} bytes"
        )
    return files


class Tokens(NamedTuple):
    """One tokenizer's output for a batch of texts: token ids, end byte offsets, and each text's first token index."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class _Encoder:
    """Executor-side tokenizer wrapper holding each token's bytes and a function that encodes a list of words.

    If the tokenizer never merges across words, `encode_joined` is a fast path for concatenated plain words.
    """

    def __init__(
        self, token_bytes: list[bytes], encode: Callable, encode_joined: Callable | None
    ):
        self.encode = encode
        self.encode_joined = encode_joined
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.sizes = pc.binary_length(self.spellings).to_numpy()

    @classmethod
    def byte_level(cls, content: bytes) -> "_Encoder":
        import tiktoken
        from tokenizers import Tokenizer

        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(content)
        config = json.loads(content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        byte_decoder = {
            256 + i: byte
            for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
        }
        tokens = list(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
        token_bytes = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

        def encode(words: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    words, add_special_tokens=False
                )
            ]

        # When token ids follow merge order, tiktoken produces the same tokens several times faster.
        merged = [
            "".join(merge).replace(" ", "") for merge in config["model"]["merges"]
        ]
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_default_split = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            config["normalizer"]
            or not uses_default_split
            or merged != tokens[256 : 256 + len(merged)]
        ):
            return cls(token_bytes, encode, None)
        ranks = dict(zip(token_bytes, range(256 + len(merged))))
        fast_encoder = tiktoken.Encoding(
            "aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(token_bytes, encode, fast_encoder.encode_to_numpy)

    @classmethod
    def pieces(cls, content: bytes) -> "_Encoder":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        pieces = [
            piece.replace(PIECE_SPACE, " ")
            for piece in processor.id_to_piece(list(range(len(processor))))
        ]
        return cls(
            [
                (
                    bytes.fromhex(byte[1])
                    if (byte := BYTE_PIECE.fullmatch(piece))
                    else piece.encode()
                )
                for piece in pieces
            ],
            # SentencePiece adds the leading space itself.
            lambda words: processor.encode([word[1:] for word in words], num_threads=1),
            (
                None
                if any(" " in piece.lstrip(" ") for piece in pieces)
                else lambda text: processor.encode(text[1:])
            ),
        )

    def _one_by_one(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word separately, returning the flattened token ids and the token count per word."""
        encoded = self.encode(words.cast(pa.large_string()).to_pylist())
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one string, falling back to `_one_by_one` if word boundaries cannot be recovered."""
        bounds = np.frombuffer(
            words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset
        )
        ids = np.array(
            self.encode_joined(
                words.buffers()[2][bounds[0] : bounds[-1]].to_pybytes().decode()
            ),
            np.int32,
        )
        ends = bounds[0] + counts_to_offsets(self.sizes[ids])
        offsets = ends.searchsorted(bounds)
        if offsets[-1] != len(ids) or (ends[offsets] != bounds).any():
            return self._one_by_one(words)
        return ids, np.diff(offsets)

    def tokenize(
        self, words: pa.Array, n_plain: int
    ) -> tuple[pa.LargeListArray, np.ndarray]:
        """Return each word's token ids and whether they decode back to it. The first `n_plain` words must be plain."""
        parts = [(np.empty(0, np.int32), np.empty(0, np.int64))]
        for subset, encode in (
            (words[:n_plain], self._together),
            (words[n_plain:], self._one_by_one),
        ):
            parts += [
                encode(subset.slice(start, WORDS_PER_CALL))
                for start in range(0, len(subset), WORDS_PER_CALL)
            ]
        ids, counts = map(np.concatenate, zip(*parts))
        decoded = pa.LargeListArray.from_arrays(
            counts_to_offsets(counts), self.spellings.take(ids)
        )
        is_lossless = pc.equal(
            pc.binary_join(decoded, pa.scalar(b"", pa.large_binary())), words
        )
        return pa.LargeListArray.from_arrays(
            decoded.offsets, ids
        ), is_lossless.to_numpy(zero_copy_only=False)


def _pretokenize(texts: pa.Array, split_on_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """Prefix each text with a space and split it, returning the words and each text's first word index.

    Splits occur before a space that does not follow whitespace, where neither tokenizer merges.
    Null texts have no words.
    """
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    prefixed = pc.binary_join_element_wise(
        space, texts.cast(pa.large_binary()), empty
    ).fill_null(empty)
    offsets = np.frombuffer(prefixed.buffers()[1], np.int64, len(texts) + 1)
    content = prefixed.buffers()[2]
    data = np.frombuffer(content, np.uint8, offsets[-1])

    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        before_spaces = np.flatnonzero(data[1:] == SPACE)
        is_boundary[before_spaces + 1] = ~IS_WHITESPACE_END_BYTE[data[before_spaces]]
        # Splitting off a trailing space would create a word that SentencePiece receives as an empty string.
        is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), content]
    )
    return words, np.searchsorted(bounds, offsets)


def _tokenize(
    texts: pa.Array, encoders: list[_Encoder]
) -> Iterator[tuple[slice, list[Tokens]]]:
    """Yield both tokenizations of the texts, chunk by chunk. Each distinct word is tokenized once."""
    split_on_spaces = all(encoder.encode_joined for encoder in encoders)
    chunks = list(text_chunks(texts, ALIGNED_BYTES))
    words, word_offsets = zip(
        *(_pretokenize(texts[chunk], split_on_spaces) for chunk in chunks)
    )
    # The encoded chunks share one dictionary.
    words = pa.chunked_array(words).dictionary_encode()
    distinct = (
        words.chunks[-1].dictionary
        if words.num_chunks
        else pa.array([], pa.large_binary())
    )
    is_plain = pc.match_substring_regex(distinct.cast(pa.large_string()), PLAIN_WORD)
    is_plain = is_plain.to_numpy(zero_copy_only=False) & split_on_spaces
    order = np.argsort(~is_plain, kind="stable")
    lookups, is_lossless = zip(
        *(
            encoder.tokenize(distinct.take(order), is_plain.sum())
            for encoder in encoders
        )
    )
    is_lossless = np.logical_and(*is_lossless)
    inverse_order = order.argsort(kind="stable")

    dict_indices = pa.chunked_array([part.indices for part in words.chunks], pa.int32())
    cursor = 0
    for chunk, bounds in zip(chunks, word_offsets):
        word_indices = inverse_order[dict_indices.slice(cursor, bounds[-1]).to_numpy()]
        n_words = np.diff(bounds)
        cursor += bounds[-1]
        is_valid = np.diff(counts_to_offsets(~is_lossless[word_indices])[bounds]) == 0
        word_indices = word_indices[np.repeat(is_valid, n_words)]
        bounds = counts_to_offsets(n_words * is_valid)
        tokenizations = []
        for encoder, lookup in zip(encoders, lookups):
            id_lists = lookup.take(word_indices)
            ids = id_lists.flatten().to_numpy()
            tokenizations.append(
                Tokens(
                    ids,
                    encoder.sizes.take(ids).cumsum(),
                    id_lists.offsets.to_numpy()[bounds],
                )
            )
        yield chunk, tokenizations


@dataclass(frozen=True)
class Alignment:
    """Two tokenizations of the same texts, with each token's group and each link's pair of token indices.

    Groups and links are numbered across the whole batch. The offsets give each text's first group and link.
    """

    a: Tokens
    b: Tokens
    groups_a: np.ndarray
    groups_b: np.ndarray
    group_offsets: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray
    link_offsets: np.ndarray


def align(a: Tokens, b: Tokens) -> Alignment:
    """Find the groups and links of two tokenizations of the same bytes."""
    n_a, n_b = len(a.ids), len(b.ids)
    # A token's rightmost overlapping token is the one that contains its last byte.
    last_b = np.repeat(np.arange(n_b), np.diff(b.ends, prepend=0))[a.ends - 1]
    last_a = np.repeat(np.arange(n_a), np.diff(a.ends, prepend=0))[b.ends - 1]

    # Tokens ending at the same byte would form a cycle, so the A token is the terminal and points to itself.
    is_terminal = b.ends[last_b] == a.ends
    successors = np.concatenate(
        [np.where(is_terminal, np.arange(n_a), n_a + last_b), last_a]
    )
    while not np.array_equal(successors, doubled := successors[successors]):
        successors = doubled
    groups_before = counts_to_offsets(is_terminal)
    groups = groups_before[successors]

    # Each A token links to a contiguous range of B tokens, starting where the previous token's range ended.
    first_b = np.concatenate([[0], last_b + is_terminal])[:-1]
    n_links = last_b - first_b + 1
    links = (
        np.repeat(np.arange(n_a), n_links),
        concat_ranges(first_b, n_links),
        counts_to_offsets(n_links)[a.offsets],
    )
    return Alignment(a, b, groups[:n_a], groups[n_a:], groups_before[a.offsets], *links)


def map_alignments(
    docs: DataFrame,
    tokenizers: TokenizerFiles,
    to_columns: Callable[[Alignment], dict],
    schema: str,
) -> DataFrame:
    """Align each document and return its `doc_id` with the `schema` columns, built by `to_columns` on executors.

    A receives the text with a leading space; B adds that space itself. Special tokens are neither added
    nor recognized. A text has no tokens if it is null, empty or invalid UTF-8, or if it fails to round-trip
    through either tokenizer. Texts are never truncated. Each input row produces one output row, including
    duplicates and rows with a null id, so empty input gives empty output. Other columns are ignored.
    """
    files_bc = docs.sparkSession.sparkContext.broadcast(tuple(tokenizers))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = []
        for batch in batches:
            encoders = encoders or [
                _Encoder.byte_level(files_bc.value[0]),
                _Encoder.pieces(files_bc.value[1]),
            ]
            for dedup_chunk in text_chunks(batch["text"], SHARED_BYTES):
                doc_ids = batch["doc_id"][dedup_chunk]
                for chunk, tokenizations in _tokenize(
                    batch["text"][dedup_chunk], encoders
                ):
                    yield pa.record_batch(
                        {"doc_id": doc_ids[chunk], **to_columns(align(*tokenizations))}
                    )

    texts = docs.select(
        col("doc_id").cast("long"),
        try_validate_utf8(nullif("text", lit(""))).alias("text"),
    )
    return texts.mapInArrow(align_partition, f"doc_id long, {schema}")


def _to_list_array(
    values: np.ndarray, offsets: np.ndarray, base_offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Build one int32 list per text, subtracting the text's base offset from its values if provided."""
    if base_offsets is not None:
        values = values - np.repeat(base_offsets[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


def align_tokens(docs: DataFrame, tokenizers: TokenizerFiles) -> DataFrame:
    """Return each document's token ids, token groups and links. See `map_alignments` for input handling.

    Link k connects token `links_a[k]` of A to token `links_b[k]` of B. Token and group indices are zero-based.
    """

    def to_columns(alignment: Alignment) -> dict:
        return {
            "ids_a": _to_list_array(alignment.a.ids, alignment.a.offsets),
            "ids_b": _to_list_array(alignment.b.ids, alignment.b.offsets),
            "groups_a": _to_list_array(
                alignment.groups_a, alignment.a.offsets, alignment.group_offsets
            ),
            "groups_b": _to_list_array(
                alignment.groups_b, alignment.b.offsets, alignment.group_offsets
            ),
            "links_a": _to_list_array(
                alignment.links_a, alignment.link_offsets, alignment.a.offsets
            ),
            "links_b": _to_list_array(
                alignment.links_b, alignment.link_offsets, alignment.b.offsets
            ),
        }

    return map_alignments(docs, tokenizers, to_columns, ALIGNMENT_SCHEMA)


def _group_digests(
    aligned: Alignment, get_entry_strings: Callable[[int], pa.Array]
) -> list[str]:
    """Return the SHA-256 of each text's groups serialized as `a1,a2|b1;a3|b2,b3`, or an empty string if it has none."""
    bounds_a = counts_to_offsets(np.bincount(aligned.groups_a))
    bounds_b = counts_to_offsets(np.bincount(aligned.groups_b))
    # Each entry is 3 * token id, plus 0, 1 or 2 to select the delimiter that follows it.
    entries = np.empty(len(aligned.a.ids) + len(aligned.b.ids), np.int64)
    entries[np.arange(len(aligned.a.ids)) + bounds_b[aligned.groups_a]] = (
        3 * aligned.a.ids
    )
    entries[np.arange(len(aligned.b.ids)) + bounds_a[aligned.groups_b + 1]] = (
        3 * aligned.b.ids
    )
    entries[bounds_a[1:] + bounds_b[:-1] - 1] += 1
    entries[bounds_a[1:] + bounds_b[1:] - 1] += 2

    strings = get_entry_strings(int(entries.max(initial=0)).bit_length()).take(entries)
    starts = np.frombuffer(strings.buffers()[1], np.int64, len(strings) + 1)[
        aligned.a.offsets + aligned.b.offsets
    ]
    content = strings.buffers()[2]
    return [
        sha256(content[start : end - 1]).hexdigest() if end > start else ""
        for start, end in pairwise(starts)
    ]


class _AlignmentSummarizer:
    """Summarizes each text: token, group and link counts, a digest, and distinct id `pairs` with link counts."""

    def __init__(self):
        self.written = {}

    def written_entries(self, bits: int) -> pa.Array:
        """Return a cached lookup table of the serialized `_group_digests` entries that fit in `bits` bits."""
        if bits not in self.written:
            self.written[bits] = pa.array(
                [f"{n // 3}{',|;'[n % 3]}" for n in range(1 << bits)], pa.large_string()
            )
        return self.written[bits]

    def __call__(self, aligned: Alignment) -> dict:
        pairs = (
            aligned.a.ids[aligned.links_a].astype(np.int64) << 32
            | aligned.b.ids[aligned.links_b]
        )
        for start, end in pairwise(aligned.link_offsets):
            pairs[start:end].sort()
        n_links = np.diff(aligned.link_offsets)
        runs = run_bounds(pairs, np.repeat(np.arange(len(n_links)), n_links))
        packed = np.empty(len(runs) - 1, PAIR_TYPE)
        packed["pair"], packed["links"] = pairs[runs[:-1]], np.diff(runs)
        return {
            "n_a": np.diff(aligned.a.offsets),
            "n_b": np.diff(aligned.b.offsets),
            "n_groups": np.diff(aligned.group_offsets),
            "n_links": n_links,
            "groups_sha256": _group_digests(aligned, self.written_entries),
            "pairs": [
                packed[start:end].tobytes()
                for start, end in pairwise(runs.searchsorted(aligned.link_offsets))
            ],
        }


def _unpack_summaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield summaries in chunks: the columns other than `pairs`, the unpacked pairs, and the pair count per row."""
    for batch in batches:
        for chunk in text_chunks(batch["pairs"], UNPACK_CHUNK_BYTES):
            packed = batch["pairs"][chunk].to_pylist()
            n_pairs = np.fromiter(map(len, packed), np.int64) // PAIR_TYPE.itemsize
            yield batch[chunk].drop_columns("pairs"), np.frombuffer(
                b"".join(packed), PAIR_TYPE
            ), n_pairs


def _sum_link_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, pairs, _ in _unpack_summaries(batches):
        encoded = pa.array(pairs["pair"].copy()).dictionary_encode()
        link_counts = np.bincount(encoded.indices.to_numpy(), pairs["links"]).astype(
            np.int64
        )
        yield pa.record_batch({"pair": encoded.dictionary, "links": link_counts})


def _score_by_broadcast(outlines: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `n_best` and `count_sum` to the summaries by broadcasting `counts`, which must fit in each task's memory."""
    table = counts.toArrow().sort_by("pair")
    counts_bc = outlines.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, pairs, n_pairs in _unpack_summaries(batches):
            all_pairs, totals, is_best = counts_bc.value
            indices = all_pairs.searchsorted(pairs["pair"])
            for name, weights in (("n_best", is_best), ("count_sum", totals)):
                prefix_sums = counts_to_offsets(pairs["links"] * weights[indices])
                rows = rows.append_column(
                    name, np.diff(prefix_sums[counts_to_offsets(n_pairs)])
                )
            yield rows

    return outlines.mapInArrow(
        score_partition,
        f"{outlines.drop('pairs').schema.toDDL()}, n_best long, count_sum long",
    )


def _score_by_join(outlines: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `n_best` and `count_sum` to the summaries using a salted join, which handles `counts` of any size."""

    def explode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, pairs, n_pairs in _unpack_summaries(batches):
            columns = {name: pairs[name].astype(np.int64) for name in PAIR_TYPE.names}
            yield pa.record_batch(
                {"row": np.repeat(rows["row"].to_numpy(), n_pairs), **columns}
            )

    links = outlines.select("row", "pairs").mapInArrow(
        explode_pairs, "row long, pair long, links long"
    )
    scores = (
        salted_join(links, counts, ["pair"], spread_by=["row"])
        .groupBy("row")
        .agg(
            F.sum(when(col("is_best"), col("links"))).alias("n_best"),
            F.sum(col("links") * col("count")).alias("count_sum"),
        )
    )
    return outlines.join(scores, "row", "left").fillna(0, ["n_best", "count_sum"])


def map_vocabularies(
    docs: DataFrame,
    tokenizers: TokenizerFiles,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> tuple[DataFrame, DataFrame]:
    """Learn a mapping from B's token ids to A's from a corpus, and score how well it fits each document.

    The first DataFrame has one row per linked `id_a` and `id_b`, with its corpus-wide link `count` and
    `is_best`: whether that is the highest count for the `id_b`. Tied pairs are all marked best.

    The second has one row per document, as in `map_alignments`: token, group and link counts, the number
    of links in best pairs (`n_best`), the sum of its links' pair counts (`count_sum`), and a digest of its groups.
    """
    summaries_dir = new_scratch_dir(docs.sparkSession)
    summaries = map_alignments(docs, tokenizers, _AlignmentSummarizer(), SUMMARY_SCHEMA)
    with_row_ids = summaries.withColumn("row", monotonically_increasing_id())
    with_row_ids.write.option("parquet.enable.dictionary", False).parquet(summaries_dir)
    summaries = docs.sparkSession.read.parquet(summaries_dir)

    # Each `id_b` window partition is bounded by the size of A's vocabulary.
    id_a = shiftright("pair", 32)
    id_b = col("pair").bitwiseAND(0xFFFFFFFF)
    counts = checkpoint_and_release_shuffle(
        summaries.select("pairs")
        .mapInArrow(_sum_link_counts, "pair long, links long")
        .groupBy("pair")
        .agg(F.sum("links").alias("count"))
        .withColumn(
            "is_best", col("count") == F.max("count").over(Window.partitionBy(id_b))
        )
    )
    scored = (
        _score_by_broadcast if counts.count() <= max_broadcast_pairs else _score_by_join
    )(summaries, counts)
    report = scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
    return (
        counts.select(
            id_a.cast("int").alias("id_a"),
            id_b.cast("int").alias("id_b"),
            "count",
            "is_best",
        ),
        report,
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    byte_level_path: str | None = None,
    pieces_path: str | None = None,
) -> DataFrame:
    """Align two tokenizers on all documents, and report per document how well their vocabularies map.

    If `output_dir` is set, also write the `vocabulary_map` and the per-document `alignments` there.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizers = load_tokenizers(byte_level_path, pieces_path)
    vocabulary_map, report = map_vocabularies(docs, tokenizers)
    if output_dir:
        vocabulary_map.write.mode("overwrite").parquet(f"{output_dir}/vocabulary_map")
        align_tokens(docs, tokenizers).write.mode("overwrite").parquet(
            f"{output_dir}/alignments"
        )
    return report
